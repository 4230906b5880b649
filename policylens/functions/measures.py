"""Deterministic sums, means and ratios that don't depend on row order.

Monetary amounts stay decimal throughout, and ratios are rounded as decimals, never as doubles.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str
Rounding = Callable[[Column, int], Column]

HALF_UP: Rounding = F.round
HALF_EVEN: Rounding = bround

MONEY = DecimalType(38, 2)

# Spark divides two values of this type at scale 16, versus scale 6 for two MONEY values. At scale
# 6, double rounding would incorrectly round up a quotient just below the halfway point.
_OPERAND_TYPE = DecimalType(22, 2)


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def total(amount: ColumnOrName) -> Column:
    """Sum an amount as MONEY, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def sum_if(condition: Column, amount: ColumnOrName) -> Column:
    """Sum an amount, treating rows that don't match the condition as 0."""
    return total(when(condition, _to_column(amount)).otherwise(0))


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def mean(value: ColumnOrName) -> Column:
    """Return the double nearest to the exact mean of integers or scale-2 decimals."""
    scaled_sum = (F.sum(value) * 100).cast("double")
    return try_divide(scaled_sum, count(value) * 100.0)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a decimal with scale 16, or null if the divisor is 0."""
    return try_divide(
        _to_column(dividend).cast(_OPERAND_TYPE),
        _to_column(divisor).cast(_OPERAND_TYPE),
    )


def round_to_decimal(
    value: ColumnOrName, places: int, rounding: Rounding = HALF_UP
) -> Column:
    """Round a number to a decimal with scale `places`."""
    decimal_value = _to_column(value).cast(DecimalType(38, 16))
    return rounding(decimal_value, places).cast(DecimalType(38, places))


def percentage(
    part: ColumnOrName,
    whole: ColumnOrName,
    places: int = 2,
    rounding: Rounding = HALF_UP,
) -> Column:
    """Return `100 * part / whole` rounded to `places` decimal places, or null if `whole` is 0."""
    return (rounding(safe_divide(part, whole), places + 2) * 100).cast(
        DecimalType(38, places)
    )


def percentage_or_zero(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `100 * part / whole` to two decimal places if `whole` is positive, otherwise 0."""
    return when(_to_column(whole) > 0, percentage(part, whole)).otherwise(0)


def percentage_where(condition: Column) -> Column:
    """Return the percentage of a group's rows that match the condition, to two decimal places."""
    return percentage(count_if(condition), count("*"))


def count_by_code(column: str, **code_by_alias: str) -> list[Column]:
    """Return one aggregate per `alias=code` argument, counting rows where `column` equals the code."""
    return [
        expr(f"count_if({column} = '{code}') AS {alias}")
        for alias, code in code_by_alias.items()
    ]
