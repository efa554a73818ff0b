"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast limit, in rows times columns. Spark estimates from file size, which can be 1% of the in-memory size.
MAX_BROADCAST_VALUES = 2_000_000


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup with one or a few rows per key. As in ``groupBy``, null keys are treated as equal.

    Adaptive query execution splits skewed partitions only if the join has its own shuffles. A plain equi-join shares
    its partitioning with an adjacent operation on the same keys, such as the aggregation that produced ``lookup_df``,
    leaving a hot key in a single task. The null-safe comparison prevents that partitioning from being reused.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def split_by_key_match(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows, based on whether their key is in ``lookup_df``."""
    return join_null_safe(df, lookup_df, keys, "left_anti"), join_null_safe(
        df, lookup_df, keys, "left_semi"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within both Spark's auto-broadcast threshold and ``MAX_BROADCAST_VALUES``."""
    return _is_auto_broadcastable(df) and _fits_broadcast_limit(df)


def prevent_large_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to protect the driver if ``df`` looks broadcastable only because it compresses well."""
    return (
        df.hint("merge")
        if _is_auto_broadcastable(df) and not _fits_broadcast_limit(df)
        else df
    )


def _fits_broadcast_limit(df: DataFrame) -> bool:
    return df.count() * len(df.columns) <= MAX_BROADCAST_VALUES


def _is_auto_broadcastable(df: DataFrame) -> bool:
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
