"""String helpers for names, business numbers, word splitting, hashing and case conversion."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    format_string,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    translate,
    upper,
    when,
)

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def full_name() -> Column:
    """Concatenate the first and last name, returning null if either is null."""
    return expr("concat(first_name, ' ', last_name)")


def format_business_number(
    prefix: str, date_col: Column | str, row_id: Column | str
) -> Column:
    """Format an identifier such as `POL-2024-00017`, returning null if the date is null."""
    year = F.year(date_col).cast("string")
    return concat(lit(f"{prefix}-"), year, format_string("-%05d", row_id))


def words(text: Column | str) -> Column:
    """Split text into an array of words, defined as maximal runs of Unicode letters and digits."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def sha256(text: Column | str) -> Column:
    return sha2(text, 256)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, ascii_lowercase, ascii_uppercase)
    return when(_is_ascii(text), upper(text)).otherwise(translated)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(_is_ascii(text), lower(text)).otherwise(translated)


def _is_ascii(text: Column | str) -> Column:
    return octet_length(text) == length(text)
