"""Find the fao items whose values are most similar to each cw sector's."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.functions.measures import to_megatons
from crosstally.models import staging


def find_nearest_items(
    cw_data: DataFrame, fao_data: DataFrame, countries: DataFrame, top_k: int
) -> DataFrame:
    """Return each sector's ``top_k`` nearest items by Bray-Curtis distance over their shared countries and years.

    Duplicates are summed before the join, so each join key has one row per sector and one per item, regardless of
    table size. The join output is not shuffled: each task partially aggregates it to one row per sector and item.
    """
    join_keys = ["country_code", "year"]
    sectors = (
        cw_data.filter(F.isnotnull("value"))
        .groupBy(F.col("iso_code3").alias("country_code"), "year", "sector")
        .agg(F.sum("value").alias("cw"))
    )
    items = (
        staging.with_country_code(fao_data.filter(F.isnotnull("value")), countries)
        .groupBy(*join_keys, "item_code")
        .agg(F.sum(to_megatons("value")).alias("fao"))
    )
    distance = F.try_divide(
        F.sum(F.abs(F.col("cw") - F.col("fao"))), F.sum(F.abs("cw") + F.abs("fao"))
    )
    distance_window = Window.partitionBy("sector").orderBy(
        F.round("distance", 9), "item_code"
    )
    return (
        sectors.join(items, join_keys)
        .groupBy("sector", "item_code")
        .agg(F.count("*").alias("cells"), distance.alias("distance"))
        .filter(F.isnotnull("distance"))
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= top_k)
        .select("sector", F.col("place").cast("long"), "item_code", "cells", "distance")
    )
