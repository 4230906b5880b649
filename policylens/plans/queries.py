"""Query the curated and analytics views over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from policylens.cdc.raw_layer import RawLayer
from policylens.operators.frames import row_counts
from policylens.plans import analytics, curated, layers
from policylens.runtime import generate_run_name, new_scratch_path
from policylens.sources.landed import DEFAULT_AS_OF_DATE, change_log, read_landed_tables
from policylens.sources.store import Store


def underwriting_detail(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Join each policy to its customer, underwriting decisions and underwriter."""
    return curated.underwriting_detail(read_landed_tables(spark, data_dir), as_of)


def risk_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and score each policy's risk factors, and list them by descending absolute impact."""
    return curated.risk_factor_summary(read_landed_tables(spark, data_dir))


def risk_factor_parts(
    spark: SparkSession, data_dir: str, chunk_size: int = 100
) -> DataFrame:
    """Split each policy's risk factors into numbered chunks, for lists too long for one string."""
    return curated.risk_factor_parts(read_landed_tables(spark, data_dir), chunk_size)


def claims_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to its policy, customer, adjuster and payment totals."""
    return curated.claims_detail(read_landed_tables(spark, data_dir))


def claim_payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each claim's payments by type and method."""
    return curated.claim_payments_summary(read_landed_tables(spark, data_dir))


def customer_360(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Summarize each customer's policies, claims, loss ratio and tenure."""
    return curated.customer_360(read_landed_tables(spark, data_dir), as_of)


def policy_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each policy's risk factors, latest decision and claims."""
    return curated.policy_risk_profile(read_landed_tables(spark, data_dir))


def customer_pii_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export customers for analysts, without names, addresses or plaintext contact details."""
    store = Store(spark, output_dir or new_scratch_path(spark, "customer_export"))
    store.replace(
        {
            "customers": curated.pseudonymized_customers(
                read_landed_tables(spark, data_dir)
            )
        }
    )
    return store["customers"]


def kpi_underwriting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision counts, approval rate and amounts by month and product."""
    return analytics.kpi_underwriting(underwriting_detail(spark, data_dir))


def kpi_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts, amounts and statuses by month, claim type and product."""
    return analytics.kpi_claims(claims_detail(spark, data_dir))


def loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of losses to premium for policies with claims, by month and product."""
    return analytics.loss_ratio(read_landed_tables(spark, data_dir))


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and amounts of fraud-flagged claims by month, product and claim type."""
    return analytics.fraud_summary(claims_detail(spark, data_dir))


def geographic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize policies, claims and loss ratio by customer state."""
    raw = read_landed_tables(spark, data_dir)
    return analytics.geographic_summary(
        curated.get_weighted_policies(raw), curated.claims_detail(raw)
    )


def underwriter_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision counts, approval rate and business written per underwriter."""
    return analytics.underwriter_performance(underwriting_detail(spark, data_dir))


def adjuster_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts, settlement rate and payouts per adjuster."""
    return analytics.adjuster_performance(claims_detail(spark, data_dir))


def build_curated_layer(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Publish the five curated views to trial schemas and return their row counts."""
    warehouse = new_scratch_path(spark, "warehouse")
    raw = read_landed_tables(spark, data_dir)
    layer = layers.curated_layer(
        spark, warehouse, raw, as_of, prefix=f"{generate_run_name('trial')}_"
    )
    layer.build()
    return layer.row_counts()


def build_analytics_layer(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Publish both layers to trial schemas and return the row counts of the seven KPI views."""
    warehouse = new_scratch_path(spark, "warehouse")
    raw = read_landed_tables(spark, data_dir)
    layer = layers.build_layers(
        spark, warehouse, raw, as_of, prefix=f"{generate_run_name('trial')}_"
    )
    return layer.row_counts().drop("schema_name")


def lasting_views(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Publish the twelve views once, and query them from another session before and after a merge.

    Snapshots of each view's row count and of the claims KPIs are saved in the trial warehouse.
    """
    raw = RawLayer(spark, new_scratch_path(spark, "warehouse")).adopt(data_dir)
    prefix = f"{generate_run_name('trial')}_"
    kpi_layer = layers.build_layers(
        spark, raw.warehouse, raw, as_of, "view", prefix=prefix
    )
    sql_names = {
        name: layer.sql_name(name)
        for layer in (kpi_layer.below, kpi_layer)
        for name in layer
    }
    kpi_columns = (
        "month claim_type product_type total_claims total_approved total_paid".split()
    )
    reader_session = spark.newSession()
    output_dir = f"{raw.warehouse}/readings"

    def snapshot_views(phase: str) -> DataFrame:
        views = {
            name: reader_session.table(sql_name) for name, sql_name in sql_names.items()
        }
        claims = views["kpi_claims"].select(lit(phase).alias("phase"), *kpi_columns)
        Store(reader_session, output_dir).replace(
            {phase: claims, f"rows_{phase}": row_counts(views, "rows")}
        )
        return Store(spark, output_dir)[phase]

    before_df = snapshot_views("before")
    raw.merge(change_log(spark, data_dir))
    return before_df.unionByName(snapshot_views("after"))
