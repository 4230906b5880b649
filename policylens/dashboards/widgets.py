"""Shared dashboard helpers for filters, KPI cards, bar charts and labelled tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from policylens.functions.measures import zero_if_null


def _matches_selection(column: str, values: Sequence[str] | None) -> Column:
    """Build a predicate matching `values`, or any non-null value if `values` is None.

    Null is excluded from the default because it is never a filter option.
    """
    return col(column).isNotNull() if values is None else col(column).isin(list(values))


@dataclass(frozen=True)
class ClaimSelection:
    """Filters for the claims page."""

    claim_types: Sequence[str] | None = None
    products: Sequence[str] | None = None

    def matches(self) -> Column:
        return _matches_selection("claim_type", self.claim_types) & _matches_selection(
            "product_type", self.products
        )


@dataclass(frozen=True)
class DecisionSelection:
    """Filters for the underwriting page. A month matches if its first day is in the date range."""

    products: Sequence[str] | None = None
    first_month: date | None = None
    last_month: date | None = None

    def matches(self) -> Column:
        predicate = _matches_selection("product_type", self.products)
        if self.first_month:
            predicate &= col("month") >= self.first_month
        if self.last_month:
            predicate &= col("month") <= self.last_month
        return predicate


ALL_CLAIMS = ClaimSelection()
ALL_DECISIONS = DecisionSelection()

ColumnSelector = Callable[[str], Column]


def aggregate_by_selection(
    kpis: DataFrame,
    selections: Mapping[str, ClaimSelection | DecisionSelection],
    build_aggregates: Callable[[ColumnSelector], list[Column]],
) -> DataFrame:
    """Compute one row of metrics per named selection in a single pass over `kpis`.

    A selection that matches nothing still produces a row. `build_aggregates` receives a function
    that maps a column name to that column, masked to null for rows outside the selection.
    """

    def build_card(name: str, predicate: Column) -> Column:
        aggregates = build_aggregates(lambda column: when(predicate, col(column)))
        return struct(lit(name).alias("selection"), *aggregates)

    cards = array(
        *(
            build_card(name, selection.matches())
            for name, selection in selections.items()
        )
    )
    return kpis.agg(cards.alias("cards")).select(inline("cards"))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning 0 if the denominator is zero or either input is null."""
    return zero_if_null(try_divide(numerator.cast("double"), denominator))


def bars(
    kpis: DataFrame, columns_by_label: Mapping[str, str], label: str, value_column: str
) -> DataFrame:
    """Sum each column in `columns_by_label` into one bar chart row, preserving the mapping order."""
    bar_structs = (
        struct(
            lit(label_text).alias(label),
            lit(position).alias("position"),
            zero_if_null(F.sum(column)).alias(value_column),
        )
        for position, (label_text, column) in enumerate(
            columns_by_label.items(), start=1
        )
    )
    return kpis.agg(array(*bar_structs).alias("bars")).select(inline("bars"))


def format_ranking(ranked_df: DataFrame, column_labels: Mapping[str, str]) -> DataFrame:
    """Sort by position and select the given columns, aliased to their display labels."""
    display_columns = (
        col(column).alias(label) for column, label in column_labels.items()
    )
    return ranked_df.orderBy("position").select(*display_columns)


def sort_by_month(df: DataFrame) -> DataFrame:
    return df.orderBy(asc_nulls_last("month"))
