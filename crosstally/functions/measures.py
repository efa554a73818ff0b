"""Arithmetic helpers for emission values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.functions.sql_text import gap_sql, rounded_sql, status_sql

RATIO_DECIMALS = 4
_RATIO_EPSILON = 1e-14


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN in ``value`` with null, so that sums skip missing values instead of propagating NaN."""
    return df.withColumn("value", F.expr("nanvl(value, NULL)"))


def to_megatons(kilotons_col: str) -> Column:
    """Convert a column from kilotons (the fao unit) to megatons (the cw unit)."""
    return F.col(kilotons_col) / codes.KILOTONS_PER_MEGATON


def sum_where(condition: Column, value_col: str = "value") -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, or return null if none has a non-null value."""
    return F.sum(F.when(condition, F.col(value_col)))


def share_within(value_col: str, *group_cols: str) -> Column:
    """Return each row's share of its group total, or null if the total is 0. Intended for pre-aggregated rows."""
    return F.try_divide(
        value_col, F.sum(value_col).over(Window.partitionBy(*group_cols))
    )


def rounded_ratio(dividend: str, divisor: str) -> Column:
    """Return the ratio rounded to four decimal places, or null if the divisor is 0."""
    return F.expr(
        rounded_sql(
            f"try_divide({dividend}, {divisor})", RATIO_DECIMALS, _RATIO_EPSILON
        )
    )


def with_check_status(df: DataFrame, total_col: str, parts_sum: Column) -> DataFrame:
    """Add ``values_difference`` (``total_col`` minus ``parts_sum``, rounded) and the resulting check ``status``."""
    return (
        df.withColumn("values_difference", F.col(total_col) - parts_sum)
        .withColumn(
            "values_difference", F.expr(gap_sql("values_difference", total_col))
        )
        .withColumn("status", F.expr(status_sql("values_difference")))
    )
