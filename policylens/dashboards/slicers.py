"""Available values for the dashboard filters (slicers)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from policylens.operators.frames import union_all


def slicer_values(
    kpi_underwriting: DataFrame, kpi_claims: DataFrame, factor_stats: DataFrame
) -> DataFrame:
    """Return one row per page, slicer and value, numbered in display order."""
    month = col("month").cast("string")
    sources_by_page = {
        "underwriting": kpi_underwriting.select(
            "product_type", month.alias("first_month"), month.alias("last_month")
        ),
        "claims": kpi_claims.select("claim_type", "product_type"),
        "risk": factor_stats.select("product_type"),
    }
    options = union_all(
        df.unpivot([lit(page).alias("page")], df.columns, "slicer", "value")
        for page, df in sources_by_page.items()
    )
    # List slicers group by value. Date bounds get a null key, so each reduces to one min or max.
    slicer = col("slicer")
    group_key = when(~slicer.isin("first_month", "last_month"), col("value"))
    option_value = when(slicer == "last_month", F.max("value")).otherwise(
        F.min("value")
    )
    position_window = Window.partitionBy("page", "slicer").orderBy("value")
    return (
        options.filter(col("value").isNotNull())
        .groupBy("page", "slicer", group_key.alias("list_entry"))
        .agg(option_value.alias("value"))
        .select(
            "page",
            "slicer",
            "value",
            row_number().over(position_window).alias("position"),
        )
    )
