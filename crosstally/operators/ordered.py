"""Ranks, running totals, medians and lag/lead for groups too large to sort in a single task.

A skewed group is split into consecutive range partitions. Each partition is sorted independently, and only one
summary row per partition is combined across the group. Smaller groups use a plain window. All results are exact.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.operators.crowds import (
    ROWS_PER_TASK,
    has_skewed_group,
    split_skewed_rows,
)
from crosstally.operators.joins import join_null_safe
from crosstally.storage.scratch import materialize

_PARTITION_ID = "_run"


def _range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    # Range bounds come from a sample, so materialize the result to fix them before anything relies on them.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _PARTITION_ID, F.spark_partition_id()
        )
    )


def dense_rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a global dense rank, starting at 1 for the largest value, with nulls last."""
    order_by = F.col(value_col).desc_nulls_last()
    values = _range_partition(df.select(value_col).distinct(), order_by)
    sizes = dict(
        values.groupBy(_PARTITION_ID).count().collect()
    )  # One count per shuffle partition.
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID}]"
    )
    rank = partition_offset + F.row_number().over(
        Window.partitionBy(_PARTITION_ID).orderBy(order_by)
    )
    return join_null_safe(
        df, values.select(value_col, rank.alias(rank_col)), [value_col]
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_col`` per group, ordered by ``order_col`` and including ties.

    If any group is skewed, the window runs over sums pre-aggregated by ``order_col`` instead of over the rows.
    """
    running_window = Window.partitionBy(*keys).orderBy(order_col)
    if not has_skewed_group(df, keys, rows_per_task):
        return df.withColumn("running_total", F.sum(value_col).over(running_window))
    totals = df.groupBy(*keys, order_col).agg(
        F.sum(F.sum(value_col)).over(running_window).alias("running_total")
    )
    return join_null_safe(df, totals, [*keys, order_col])


def with_cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], value_col: str, *weight_cols: str
) -> DataFrame:
    """Add ``<weight>_below``, the cumulative weight of smaller values in the group, and ``<weight>_total``.

    ``histogram`` has one row per group and value. A few duplicates are allowed and accumulate in arbitrary order.
    """
    partitioned = _range_partition(histogram, *keys, value_col)
    group_window = Window.partitionBy(*keys)
    partition_stats = (
        partitioned.groupBy(*keys, _PARTITION_ID)
        .agg(*(F.sum(weight_col).alias(weight_col) for weight_col in weight_cols))
        .select(
            *keys,
            _PARTITION_ID,
            *(
                (F.sum(w).over(group_window.orderBy(_PARTITION_ID)) - F.col(w)).alias(
                    f"{w}_below"
                )
                for w in weight_cols
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weight_cols),
        )
    )
    local_window = (
        Window.partitionBy(*keys, _PARTITION_ID)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    below_cols = {
        f"{w}_below": F.col(f"{w}_below") + F.sum(w).over(local_window) - F.col(w)
        for w in weight_cols
    }
    return (
        join_null_safe(
            partitioned, materialize(partition_stats), [*keys, _PARTITION_ID]
        )
        .withColumns(below_cols)
        .drop(_PARTITION_ID)
    )


def with_median_and_mad(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add each group's total weight ``n``, its ``median`` and its median absolute deviation ``mad``.

    ``weight_col`` holds each row's frequency. The median of an even count is the mean of the two middle values.
    """
    non_skewed, skewed = split_skewed_rows(df, keys, rows_per_task)
    window = Window.partitionBy(*keys)
    deviation = F.abs(F.col(value_col) - F.col("median"))
    with_stats = non_skewed.withColumns(
        {
            "n": F.sum(weight_col).over(window),
            "median": F.percentile(value_col, 0.5, F.col(weight_col)).over(window),
        }
    ).withColumn("mad", F.percentile(deviation, 0.5, F.col(weight_col)).over(window))
    if skewed is None:
        return with_stats

    histogram = with_cumulative_weights(
        skewed.groupBy(*keys, value_col).agg(F.sum(weight_col).alias("rows")),
        keys,
        value_col,
        "rows",
    )
    medians = materialize(
        histogram.groupBy(*keys).agg(_weighted_median(value_col).alias("median"))
    )
    deviations = join_null_safe(histogram, medians, keys).select(
        *keys, "median", "rows", deviation.alias("deviation")
    )
    skewed_stats = (
        with_cumulative_weights(deviations, keys, "deviation", "rows")
        .groupBy(*keys, "median")
        .agg(F.sum("rows").alias("n"), _weighted_median("deviation").alias("mad"))
    )
    return with_stats.unionByName(
        join_null_safe(skewed, materialize(skewed_stats), keys)
    )


def _weighted_median(value_col: str) -> Column:
    """Build the median aggregate for a histogram with :func:`with_cumulative_weights` applied to ``rows``."""
    midpoint_offset = 2 * (F.col("rows_below") + F.col("rows")) - F.col("rows_total")
    return (
        F.min(F.when(midpoint_offset >= 0, F.col(value_col)))
        + F.min(F.when(midpoint_offset > 0, F.col(value_col)))
    ) / 2


def link_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a one-based ``version`` per key, and ``previous`` and ``next`` structs of the adjacent rows' ``carry`` columns.

    ``order_by`` must be unique within each key.
    """
    payload = F.struct(*carry)

    def build_version_cols(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return {
            "version": F.row_number().over(window).cast("long"),
            "previous": F.lag(payload).over(window),
            "next": F.lead(payload).over(window),
        }

    non_skewed, skewed = split_skewed_rows(df, keys, rows_per_task)
    linked = non_skewed.withColumns(build_version_cols(*keys))
    if skewed is None:
        return linked

    partitioned = _range_partition(skewed, *keys, *order_by)
    group_window = Window.partitionBy(*keys).orderBy(_PARTITION_ID)
    boundaries = (
        partitioned.groupBy(*keys, _PARTITION_ID)
        .agg(
            F.count("*").alias("size"),
            F.min_by(payload, F.struct(*order_by)).alias("head"),
            F.max_by(payload, F.struct(*order_by)).alias("tail"),
        )
        .select(
            *keys,
            _PARTITION_ID,
            (F.sum("size").over(group_window) - F.col("size")).alias("version"),
            F.lag("tail").over(group_window).alias("previous"),
            F.lead("head").over(group_window).alias("next"),
        )
    )
    local_cols = build_version_cols(*keys, _PARTITION_ID)
    global_cols = {
        "version": local_cols["version"] + F.col("version"),
        "previous": F.coalesce(local_cols["previous"], "previous"),
        "next": F.coalesce(local_cols["next"], "next"),
    }
    return linked.unionByName(
        join_null_safe(partitioned, boundaries, [*keys, _PARTITION_ID])
        .withColumns(global_cols)
        .drop(_PARTITION_ID)
    )
