"""Reports that profile the FAO export archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.loads import fao_lines

# A sketch of 2**14 hashes is exact up to that many distinct values and has a standard error of 0.8% beyond that.
_SKETCH_BITS = 14
_SKETCH_MERGE_PARTITIONS = 256


def draft_item_dimension(lines: DataFrame, fao_items: DataFrame) -> DataFrame:
    """Return each distinct item code and name in the exports, with any existing mapping from the item dimension."""
    mapping = fao_items.drop("item_name")
    return (
        lines.filter(F.isnotnull("item_code"))
        .groupBy("item_code", "item_name")
        .agg(F.count("*").alias("lines"))
        .join(mapping.select(F.lit(True).alias("mapped"), "*"), "item_code", "left")
        .fillna({"mapped": False})
    )


def estimate_item_coverage(lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct areas and area-years per item without shuffling the distinct values.

    A theta sketch retains the smallest hashes of a set, so the estimate is unaffected by duplicates or row order.
    Partial sketches are merged in two stages so that no single task receives all of an item's sketches.
    """
    sketch_inputs = {
        "areas": F.col("area_code"),
        "area_years": F.xxhash64("area_code", "year"),
    }
    return (
        lines.filter(
            fao_lines.is_usable() & fao_lines.is_all_gases() & F.isnotnull("value")
        )
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("item_code", "merger")
        .agg(
            F.count("*").alias("lines"),
            *(
                F.theta_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
        .groupBy("item_code")
        .agg(
            F.sum("lines").alias("lines"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
                    name
                )
                for name in sketch_inputs
            ),
        )
    )


def find_dominant_areas(lines: DataFrame, min_percent: float) -> DataFrame:
    """Return the areas that account for at least ``min_percent`` of all lines with an area code.

    Counts are exact. Partial aggregation reduces a hot key to one count per task, so a sketch would save nothing.
    """
    area_counts = (
        lines.filter(F.isnotnull("area_code"))
        .groupBy("area_code")
        .agg(F.count("*").alias("lines"))
    )
    with_total = area_counts.withColumn(
        "total_lines", area_counts.agg(F.sum("lines")).scalar()
    )
    return with_total.filter(F.col("lines") * 100 >= F.col("total_lines") * min_percent)
