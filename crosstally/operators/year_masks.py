"""Exact distinct year counts without shuffling one row per year.

Rows are grouped into blocks of 64 years, and the years in each block are aggregated into a single bitmask.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEARS_PER_BLOCK = 64


def year_block() -> Column:
    """Return the additional grouping column required by :func:`distinct_years`."""
    return F.shiftright("year", 6)


def distinct_years() -> Column:
    """Count the distinct years in a group within one :func:`year_block`."""
    return F.expr("bit_count(bit_or(shiftleft(1L, int(year & 63))))")


def count_rows_and_flag_duplicates(
    df: DataFrame, delivery_id_col: str, series_keys: Sequence[str]
) -> DataFrame:
    """Return each delivery's row count (``rows``) and whether any of its series has a duplicate year (``repeats``)."""
    return (
        df.groupBy(delivery_id_col, *series_keys, year_block())
        .agg(F.count("*").alias("rows"), distinct_years().alias("years"))
        .groupBy(delivery_id_col)
        .agg(
            F.sum("rows").alias("rows"),
            F.bool_or(F.col("years") < F.col("rows")).alias("repeats"),
        )
    )
