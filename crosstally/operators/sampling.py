"""Deterministic random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(
    df: DataFrame,
    group_col: str,
    sample_size: int,
    seed: int,
    derived: Sequence[str] = (),
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement, adding ``draw`` and the group's ``population``.

    Each row gets a random arrival time, and the earliest are selected. The times come from a hash of the row and
    the seed, so neither row order nor task retries change the sample. Duplicate rows would have the same hash,
    so they are counted instead and their earliest arrival times are generated directly, which gives every
    duplicate the same selection probability as any other row.

    ``derived`` columns are determined by the others and are excluded from the hash. List floating-point sums
    there, because their low-order bits depend on row order.
    """
    hash_cols = [name for name in df.columns if name not in derived]
    # Hashing skips nulls, so each column's null flag is hashed as well.
    fingerprint = F.xxhash64(F.lit(seed), *hash_cols, *map(F.isnull, hash_cols))
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    def draw_interarrival_time(copy_index: Column) -> Column:
        """Draw the exponential time between arrivals, with a rate equal to the number of remaining duplicates."""
        uniform = (
            F.shiftrightunsigned(F.xxhash64("fingerprint", copy_index), 12) + 0.5
        ) / 2**52
        return -F.log(uniform) / (F.col("copies") - copy_index + 1)

    arrival_time = F.aggregate(
        F.sequence(F.lit(1), "copy"),
        F.lit(0.0),
        lambda acc, i: acc + draw_interarrival_time(i),
    )
    # Spark applies the per-group limit within each task before it shuffles for this window.
    sampled = (
        row_counts.withColumn("fingerprint", fingerprint)
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(sample_size)))),
        )
        .withColumn("time", arrival_time)
        .withColumn(
            "draw",
            F.row_number().over(
                Window.partitionBy(group_col).orderBy("time", "fingerprint")
            ),
        )
        .filter(F.col("draw") <= sample_size)
    )
    populations = row_counts.groupBy(group_col).agg(F.sum("copies").alias("population"))
    return sampled.join(populations, group_col).select(
        *df.columns, F.col("draw").cast("long"), "population"
    )
