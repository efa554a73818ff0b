"""Operators that explode one row into multiple rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_SIZE = 65_536


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end``, inclusive. Requires ``end >= start``.

    Long ranges are split into chunks first, so that the full range never has to fit in a single array.
    """
    chunk_start = F.col("_chunk")
    return (
        df.withColumn("_chunk", F.explode(F.sequence(start, end, F.lit(_CHUNK_SIZE))))
        .withColumn(
            output_col,
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + (_CHUNK_SIZE - 1), end))
            ),
        )
        .drop("_chunk")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, which must be at least 1."""
    return explode_range(df, F.lit(1), F.col(count_col), "_copy").drop("_copy")
