"""Core models: differences between the two sources by category, year and country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.functions.measures import RATIO_DECIMALS, rounded_ratio
from crosstally.operators.ordered import dense_rank_descending, with_running_total
from crosstally.storage.scratch import materialize


def with_differences(df: DataFrame) -> DataFrame:
    """Add the difference ``cw_value - fao_value``, both in megatons and relative to ``fao_value``."""
    diff_df = df.withColumn("values_difference", F.col("cw_value") - F.col("fao_value"))
    return diff_df.withColumn(
        "relative_difference", rounded_ratio("values_difference", "fao_value")
    )


def build_granular_comparison(joined_totals: DataFrame) -> DataFrame:
    """Compute each row's difference and its ``running_total`` per country and category, ordered by year."""
    series_keys = ["country_code", "ipcc_category_code"]
    return with_running_total(
        with_differences(joined_totals), series_keys, "year", "values_difference"
    )


def build_yearly_comparison(yearly_totals: DataFrame) -> DataFrame:
    """Compute each country's difference over time. Windows skip missing years and use the nearest available rows."""
    window = Window.partitionBy("country_code").orderBy("year")
    return with_differences(yearly_totals).withColumns(
        {
            "running_total_difference": F.sum("values_difference").over(window),
            "ma5_values_difference": F.avg("values_difference").over(
                window.rowsBetween(-2, 2)
            ),
            "cw_yoy_difference": F.col("cw_value") - F.lag("cw_value").over(window),
            "fao_yoy_difference": F.col("fao_value") - F.lag("fao_value").over(window),
        }
    )


def mean_relative_difference() -> Column:
    """Average the rounded ratios, summing them as scaled whole numbers so that equal means are bitwise identical."""
    scale = 10**RATIO_DECIMALS
    return F.avg(F.rint(F.col("relative_difference") * scale)) / scale


def summarize_by_country(comparison: DataFrame) -> DataFrame:
    """Compute each country's total and average difference across years."""
    return comparison.groupBy("country_code").agg(
        F.sum("values_difference").alias("total_difference"),
        F.avg("values_difference").alias("avg_difference"),
        mean_relative_difference().alias("avg_relative_difference"),
    )


def build_overview(comparison: DataFrame) -> DataFrame:
    """Rank the output of :func:`summarize_by_country` by average relative difference, descending."""
    summary = materialize(summarize_by_country(comparison))
    return dense_rank_descending(
        summary, "avg_relative_difference", "rank_by_relative_difference"
    )
