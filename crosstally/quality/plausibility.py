"""Plausibility checks that need no reference total: spike detection and data freshness per country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.models import staging
from crosstally.operators.joins import join_null_safe
from crosstally.operators.merge import UPDATED_AT, MergeRule
from crosstally.storage.scratch import materialize


def find_spikes(facts: DataFrame, rule: MergeRule, factor: float) -> DataFrame:
    """Return years whose value is over ``factor`` times larger or smaller than both the previous and next values.

    Compares absolute values, skipping zeros and nulls. Duplicate rows resolve to the value with the largest magnitude.
    """
    series_keys = [key for key in rule.keys if key != "year"]
    series_window = Window.partitionBy(series_keys).orderBy("year")
    abs_value = F.abs("value")
    abs_neighbours = (F.abs("previous_value"), F.abs("next_value"))
    anomaly_type = F.when(
        abs_value > factor * F.greatest(*abs_neighbours), "spike"
    ).when(factor * abs_value < F.least(*abs_neighbours), "dip")
    return (
        facts.filter(F.col("value") != 0)
        .groupBy(*series_keys, "year")
        .agg(
            F.when(F.max("value") >= -F.min("value"), F.max("value"))
            .otherwise(F.min("value"))
            .alias("value")
        )
        .select(
            F.lit(rule.table).alias("table_name"),
            F.concat_ws("/", *series_keys).alias("series"),
            "year",
            F.lag("value").over(series_window).alias("previous_value"),
            "value",
            F.lead("value").over(series_window).alias("next_value"),
        )
        .withColumn("kind", anomaly_type)
        .dropna()
    )


def compute_freshness(
    cw_data: DataFrame, fao_data: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the latest year, latest load time and lag in years per source and country, ignoring null values."""
    columns = ["country_code", "year", "value", UPDATED_AT]
    cw_df = cw_data.withColumnRenamed("iso_code3", "country_code").select(
        F.lit("cw").alias("source"), *columns
    )
    fao_df = staging.with_country_code(fao_data, countries).select(
        F.lit("fao").alias("source"), *columns
    )
    latest_by_country = materialize(
        cw_df.unionByName(fao_df)
        .filter(F.isnotnull("value"))
        .groupBy("source", "country_code")
        .agg(
            F.max("year").alias("last_year"), F.max(UPDATED_AT).alias("last_loaded_at")
        )
    )
    latest_by_source = latest_by_country.groupBy("source").agg(
        F.max("last_year").alias("newest_year")
    )
    return join_null_safe(latest_by_country, latest_by_source, ["source"]).selectExpr(
        *latest_by_country.columns, "newest_year - last_year AS years_behind"
    )
