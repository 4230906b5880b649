"""Parsing of case documents into searchable text and structured fields.

Only plain text is parsed. Each document's `status` records the outcome: `parsed`, `empty`,
`needs_ocr` for photos and scans, or `unsupported_format` for PDF and other binary files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    decode,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split_part,
    transform,
    translate,
    trim,
    when,
)

from policylens.functions.text import WORD_PATTERN

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"

# Maps each source folder to its document kind and a title pattern that identifies that kind.
DOCUMENT_KINDS = {
    "claim_forms": ("claim_form", "claim form|notice of loss|proof of loss"),
    "medical_reports": ("medical_report", "medical report|discharge summary"),
    "policy_documents": ("policy_document", "policy schedule|declarations page"),
    "inspection_photos": ("inspection_photo", "inspection photo|inspection report"),
    "correspondence": ("letter", "dear |to whom it may concern"),
}

# Maps each field to (marker, regex). Every match contains the marker, so texts without it are
# skipped. Patterns can match only at the start of a token, which keeps the scan linear.
FIELD_PATTERNS = {
    "policy_numbers": ("POL-", r"\bPOL-[0-9A-Z]++-[0-9]++\b"),
    "claim_numbers": ("CLM-", r"\bCLM-[0-9A-Z]++-[0-9]++\b"),
    "emails": ("@", r"(?U)(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++"),
    "phones": (
        "-",
        r"(?=[+(\d])(?<![\w+])(?:\+1[ -])?(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}\b",
    ),
    "dates": ("-", r"(?=[12])\b(?:19|20)\d{2}-\d{2}-\d{2}\b"),
    "amounts": ("$", r"\$\d++(?:,\d{3})*+(?:\.\d{2})?"),
}
_FIELD_TYPES = {"dates": "date", "amounts": "decimal(14,2)"}

# Runs of whitespace and control characters, except a single plain space, which needs no replacing.
_WHITESPACE_PATTERN = r"[\x00-\x20\xa0]{2,}+|[\x00-\x1f\xa0]"

# Byte-level patterns: JPEG, PNG, GIF and TIFF magic numbers, and well-formed UTF-16 with a BOM.
_IMAGE_MAGIC_PATTERN = r"\A(?:\xff\xd8\xff|\x89PNG|GIF8[79]a|II\*\x00|MM\x00\*)"
_UTF16_PATTERN = (
    r"(?s)\A(?:\xff\xfe(?:.[^\xd8-\xdf]|.[\xd8-\xdb].[\xdc-\xdf])*+"
    r"|\xfe\xff(?:[^\xd8-\xdf].|[\xd8-\xdb].[\xdc-\xdf].)*+)\z"
)
# Files with a higher ratio of control characters are treated as binary.
_MAX_CONTROL_CHAR_RATIO = 0.05


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, using each file's path as `doc_id` and parent folder as `source`.

    Content is decoded as UTF-16 if it is well-formed and has a BOM, as UTF-8 if it contains a valid
    multi-byte character (even if other bytes are corrupt), and otherwise as Latin-1. Binary files
    get a null `text`, with the reason in `unreadable`.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    latin1 = col("latin1")
    utf8 = col("utf8")
    text = col("text")
    decoded = (
        when(latin1.rlike(_UTF16_PATTERN), decode("content", "UTF-16"))
        .when(utf8.rlike(r"[^\x00-\x7f\ufffd]"), regexp_replace(utf8, r"\A\ufeff", ""))
        .otherwise(latin1)
    )
    control_char_count = regexp_count(text, lit(r"[\x00-\x08\x0e-\x1f]"))
    is_pdf = latin1.startswith("%PDF-") & latin1.contains("endobj")
    unreadable_reason = when(latin1.rlike(_IMAGE_MAGIC_PATTERN), "needs_ocr").when(
        is_pdf | (control_char_count > 1 + length(text) * _MAX_CONTROL_CHAR_RATIO),
        "unsupported_format",
    )
    return (
        files.withColumn("latin1", decode("content", "ISO-8859-1"))
        .withColumn("utf8", make_valid_utf8(col("content").cast("string")))
        .withColumn("text", decoded)
        .select(
            col("path").alias("doc_id"),
            split_part("path", lit("/"), lit(-2)).alias("source"),
            when(unreadable_reason.isNull(), text).alias("text"),
            unreadable_reason.alias("unreadable"),
        )
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Return each document's kind, status, extracted fields and whitespace-normalized text.

    The kind is inferred from the source folder, falling back to a title at the start of a line.
    Each field is an array of distinct values in order of first occurrence. Only ISO-formatted
    dates are extracted.
    """
    text = coalesce("text", lit(""))
    has_text = text.rlike(WORD_PATTERN)
    unreadable_reason = (
        col("unreadable") if "unreadable" in documents.columns else lit(None)
    )

    def extract_field(name: str) -> Column:
        marker, pattern = FIELD_PATTERNS[name]
        candidate_text = when(text.contains(marker), text).otherwise("")
        matches = regexp_extract_all(candidate_text, lit(pattern), 0)
        if name in _FIELD_TYPES:
            cleaned = transform(matches, lambda value: translate(value, "$,", ""))
            matches = array_compact(cleaned.try_cast(f"array<{_FIELD_TYPES[name]}>"))
        return array_distinct(matches).alias(name)

    title_pattern = "|".join(pattern for _, pattern in DOCUMENT_KINDS.values())
    title = regexp_extract(concat(lit("\n"), text), rf"\n((?i:{title_pattern}))", 1)
    folder_rules = (
        when(col("source") == folder, kind)
        for folder, (kind, _) in DOCUMENT_KINDS.items()
    )
    title_rules = (
        when(col("title").rlike(f"(?i){pattern}"), kind)
        for kind, pattern in DOCUMENT_KINDS.values()
    )
    return documents.withColumn("title", title).select(
        "doc_id",
        "source",
        coalesce(*folder_rules, *title_rules, lit("other")).alias("kind"),
        coalesce(unreadable_reason, when(has_text, "parsed").otherwise("empty")).alias(
            "status"
        ),
        has_text.alias("has_text"),
        *map(extract_field, FIELD_PATTERNS),
        trim(regexp_replace(text, _WHITESPACE_PATTERN, " ")).alias("searchable_text"),
    )
