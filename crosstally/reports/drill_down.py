"""Drill-down reports that break category totals into their components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.functions.measures import sum_where
from crosstally.functions.sql_text import rounded_sql
from crosstally.operators.joins import join_null_safe

# Round before ranking so that sums differing only by floating-point error get the same rank.
_RANKING_VALUE_SQL = rounded_sql("value", places=6, noise=0.0)


def cw_drill_down(cw_data: DataFrame, cw_items: DataFrame) -> DataFrame:
    """Return each level-2 sector with its category total, its share of that total and its rank by value."""
    category_keys = ["iso_code3", "year", "ipcc_category_code"]
    rank_window = Window.partitionBy(category_keys).orderBy(
        F.expr(_RANKING_VALUE_SQL).desc_nulls_last()
    )
    return (
        _components_with_totals(
            cw_data,
            cw_items.filter(F.isnotnull("ipcc_category_code")),
            "iso_code3",
            "sector",
        )
        .withColumn("size_rank", F.dense_rank().over(rank_window).cast("long"))
        .withColumnRenamed("iso_code3", "country_code")
    )


def fao_drill_down(
    fao_data: DataFrame, fao_items: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each level-2 item, including calculated remainders, with its category total and share of that total."""
    return (
        _components_with_totals(fao_data, fao_items, "area_code", "item_code")
        .join(fao_items.select("item_code", "item_name"), "item_code", "left")
        .join(countries, F.col("area_code") == F.col("m49_code"), "left")
        .select(
            "area_code",
            F.col("iso_alpha3_code").alias("country_code"),
            *(
                "year",
                "ipcc_category_code",
                "item_code",
                "item_name",
                "value",
                "category_total",
                "share",
            ),
        )
    )


def _components_with_totals(
    facts: DataFrame, items: DataFrame, location_column: str, item_column: str
) -> DataFrame:
    """Return components with category totals. Summing duplicates first bounds each window to one row per item."""
    category_keys = [location_column, "year", "ipcc_category_code"]
    level = F.col("ipcc_category_level")
    is_total = (level == codes.TOTAL_LEVEL) & F.isnotnull("ipcc_category_code")
    is_component = level == codes.COMPONENT_LEVEL
    return (
        join_null_safe(facts, items.filter(is_total | is_component), [item_column])
        .groupBy(*category_keys, item_column, level)
        .agg(F.sum("value").alias("value"))
        .withColumn(
            "category_total",
            sum_where(is_total).over(Window.partitionBy(category_keys)),
        )
        .filter(is_component)
        .select(
            *category_keys,
            item_column,
            "value",
            "category_total",
            F.try_divide("value", "category_total").alias("share"),
        )
    )
