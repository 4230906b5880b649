"""Schemas of the eight insurance tables: columns, types, keys and source database constraints.

Readers, parsers, insert defaults and quality checks are all derived from these declarations.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
SCORE = DecimalType(5, 2)
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
COVERAGE = DecimalType(14, 2)

# Allowed values for the source database's enum columns.
GENDERS = ("M", "F", "O")
PRODUCTS = ("AUTO", "HOME", "LIFE", "HEALTH", "COMMERCIAL")
UNDERWRITER_SPECIALIZATIONS = (*PRODUCTS, "GENERAL")
ADJUSTER_SPECIALIZATIONS = ("AUTO", "PROPERTY", "LIABILITY", "MEDICAL")
POLICY_STATUSES = ("ACTIVE", "EXPIRED", "CANCELLED", "SUSPENDED")
UNDERWRITING_STATUSES = ("PENDING", "APPROVED", "DECLINED", "REFERRED")
DECISIONS = ("APPROVED", "DECLINED", "REFERRED", "COUNTER_OFFER")
RISK_CATEGORIES = ("LOW", "MEDIUM", "HIGH", "VERY_HIGH")
CLAIM_TYPES = (
    "COLLISION",
    "THEFT",
    "FIRE",
    "WATER",
    "LIABILITY",
    "MEDICAL",
    "PROPERTY",
)
CLAIM_STATUSES = ("OPEN", "UNDER_REVIEW", "APPROVED", "DENIED", "SETTLED", "CLOSED")
PRIORITIES = ("LOW", "MEDIUM", "HIGH", "URGENT")
PAYMENT_TYPES = ("PARTIAL", "FINAL", "SUPPLEMENT")
PAYMENT_METHODS = ("CHECK", "ACH", "WIRE")

INSERTED_AT = "_cdc_inserted_at"
UPDATED_AT = "_cdc_updated_at"
DELETED = "_cdc_deleted"
REPLICATION_FIELDS = (
    StructField(INSERTED_AT, TIMESTAMP),
    StructField(UPDATED_AT, TIMESTAMP),
    StructField(DELETED, BooleanType()),
)


@dataclass(frozen=True)
class Field:
    """A source column and its constraints. Landed data may violate any of them."""

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    width: int | None = None
    codes: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    default: str | int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A source table. The first field is its primary key; foreign keys use the parent key name."""

    name: str
    fields: tuple[Field, ...]
    is_staff: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def source_schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def landed_schema(self) -> StructType:
        return StructType([*self.source_schema, *REPLICATION_FIELDS])


_NAME_FIELDS = (
    Field("first_name", TEXT, required=True, width=100),
    Field("last_name", TEXT, required=True, width=100),
)
_EMPLOYEE_ID = Field("employee_id", TEXT, required=True, unique=True, width=20)
_CREATED_AT_FIELD = Field("created_at", TIMESTAMP)
_UPDATED_AT_FIELD = Field("updated_at", TIMESTAMP)

UNDERWRITERS = Table(
    "underwriters",
    (
        Field("underwriter_id", ID),
        *_NAME_FIELDS,
        _EMPLOYEE_ID,
        Field(
            "specialization",
            TEXT,
            required=True,
            codes=UNDERWRITER_SPECIALIZATIONS,
            default="GENERAL",
        ),
        Field("experience_years", INTEGER, default=0),
        Field("approval_limit", COVERAGE, default=0),
        Field("active", INTEGER, default=1),
        _CREATED_AT_FIELD,
    ),
    is_staff=True,
)

ADJUSTERS = Table(
    "adjusters",
    (
        Field("adjuster_id", ID),
        *_NAME_FIELDS,
        _EMPLOYEE_ID,
        Field("region", TEXT, width=50),
        Field(
            "specialization",
            TEXT,
            required=True,
            codes=ADJUSTER_SPECIALIZATIONS,
            default="AUTO",
        ),
        Field("active", INTEGER, default=1),
        _CREATED_AT_FIELD,
    ),
    is_staff=True,
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID),
        *_NAME_FIELDS,
        Field("date_of_birth", DATE, required=True),
        Field("gender", TEXT, required=True, codes=GENDERS),
        Field("ssn_hash", TEXT, required=True, width=64),
        Field("email", TEXT, width=255),
        Field("phone", TEXT, width=20),
        Field("address_line1", TEXT, width=255),
        Field("city", TEXT, width=100),
        Field("state", TEXT, width=2),
        Field("zip_code", TEXT, width=10),
        Field("credit_score", INTEGER, bounds=(300, 850)),
        Field("occupation", TEXT, width=100),
        Field("annual_income", AMOUNT),
        _CREATED_AT_FIELD,
        _UPDATED_AT_FIELD,
    ),
)

POLICIES = Table(
    "policies",
    (
        Field("policy_id", ID),
        Field("policy_number", TEXT, required=True, unique=True, width=20),
        Field("customer_id", ID, required=True, parent="customers"),
        Field("product_type", TEXT, required=True, codes=PRODUCTS),
        Field("coverage_amount", COVERAGE, required=True),
        Field("premium_amount", PRICE, required=True),
        Field("deductible", PRICE, required=True, default=0),
        Field("effective_date", DATE, required=True),
        Field("expiration_date", DATE, required=True),
        Field("status", TEXT, required=True, codes=POLICY_STATUSES, default="ACTIVE"),
        Field(
            "underwriting_status",
            TEXT,
            required=True,
            codes=UNDERWRITING_STATUSES,
            default="PENDING",
        ),
        Field("risk_score", SCORE, bounds=(1, 100)),
        _CREATED_AT_FIELD,
        _UPDATED_AT_FIELD,
    ),
)

UNDERWRITING_DECISIONS = Table(
    "underwriting_decisions",
    (
        Field("decision_id", ID),
        Field("policy_id", ID, required=True, parent="policies"),
        Field("underwriter_id", ID, required=True, parent="underwriters"),
        Field("decision", TEXT, required=True, codes=DECISIONS),
        Field("risk_category", TEXT, required=True, codes=RISK_CATEGORIES),
        Field("risk_score", SCORE),
        Field("premium_adjustment_pct", SCORE, default=0),
        Field("conditions", TEXT),
        Field("notes", TEXT),
        Field("decision_date", TIMESTAMP, required=True),
        Field("review_flag", INTEGER, default=0),
        _CREATED_AT_FIELD,
    ),
)

CLAIMS = Table(
    "claims",
    (
        Field("claim_id", ID),
        Field("claim_number", TEXT, required=True, unique=True, width=20),
        Field("policy_id", ID, required=True, parent="policies"),
        Field("customer_id", ID, required=True, parent="customers"),
        Field("incident_date", DATE, required=True),
        Field("reported_date", DATE, required=True),
        Field("claim_type", TEXT, required=True, codes=CLAIM_TYPES),
        Field("description", TEXT),
        Field("estimated_amount", AMOUNT),
        Field("approved_amount", AMOUNT),
        Field("status", TEXT, required=True, codes=CLAIM_STATUSES, default="OPEN"),
        Field("priority", TEXT, required=True, codes=PRIORITIES, default="MEDIUM"),
        Field("adjuster_id", ID, parent="adjusters"),
        Field("fraud_flag", INTEGER, default=0),
        _CREATED_AT_FIELD,
        _UPDATED_AT_FIELD,
    ),
)

CLAIM_PAYMENTS = Table(
    "claim_payments",
    (
        Field("payment_id", ID),
        Field("claim_id", ID, required=True, parent="claims"),
        Field("payment_date", DATE, required=True),
        Field("amount", AMOUNT, required=True),
        Field(
            "payment_type", TEXT, required=True, codes=PAYMENT_TYPES, default="FINAL"
        ),
        Field(
            "payment_method", TEXT, required=True, codes=PAYMENT_METHODS, default="ACH"
        ),
        Field("payee_name", TEXT, width=255),
        Field("notes", TEXT),
        _CREATED_AT_FIELD,
    ),
)

RISK_FACTORS = Table(
    "risk_factors",
    (
        Field("factor_id", ID),
        Field("policy_id", ID, required=True, parent="policies"),
        Field("factor_type", TEXT, required=True, width=50),
        Field("factor_value", TEXT, required=True, width=255),
        Field("impact_score", SCORE, required=True, default=0),
        Field("source", TEXT, width=50),
        Field("assessed_date", DATE),
        _CREATED_AT_FIELD,
    ),
)

# Listed in dependency order: parent tables before child tables.
TABLES = {
    table.name: table
    for table in (
        UNDERWRITERS,
        ADJUSTERS,
        CUSTOMERS,
        POLICIES,
        UNDERWRITING_DECISIONS,
        CLAIMS,
        CLAIM_PAYMENTS,
        RISK_FACTORS,
    )
}

# The tables that change logs and statement batches write to.
CDC_TABLES = {name: table for name, table in TABLES.items() if not table.is_staff}

_ROW_FIELDS = {
    field.name: field for table in CDC_TABLES.values() for field in table.source_schema
}

CHANGE_LOG_SCHEMA = StructType(
    [
        StructField("seq", ID),
        StructField("table_name", TEXT),
        StructField("op", TEXT),
        StructField("committed_at", TIMESTAMP),
        StructField("received_at", TIMESTAMP),
        *_ROW_FIELDS.values(),
    ]
)

# Audit columns that the source database sets to the statement timestamp.
AUDIT_TIMESTAMP_COLUMNS = (_CREATED_AT_FIELD.name, _UPDATED_AT_FIELD.name)

STATEMENT_SCHEMA = StructType(
    [
        StructField("stmt_no", ID),
        StructField("kind", TEXT),
        StructField("table_name", TEXT),
        StructField("issued_at", TIMESTAMP),
        StructField("guard_status", TEXT),
        StructField("approval_factor", DecimalType(3, 2)),
        *(
            field
            for name, field in _ROW_FIELDS.items()
            if name not in AUDIT_TIMESTAMP_COLUMNS
        ),
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("line_id", ID),
        StructField("table_name", TEXT),
        StructField("file_name", TEXT),
        StructField("line_no", INTEGER),
        StructField("line", TEXT),
    ]
)
