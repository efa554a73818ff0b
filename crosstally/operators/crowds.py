"""Finding the groups that are too large for the plain way of doing something.

These functions run small jobs of their own, which read only the key columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.operators.joins import split_by_key_match
from crosstally.storage.scratch import materialize

GROUP_ROWS = "_group_rows"

# The largest group that is left to a single task.
ROWS_PER_TASK = 100_000


def has_skewed_group(rows: DataFrame, keys: Sequence[str], limit: int) -> bool:
    """Whether any group has more than ``limit`` rows."""
    return (
        _may_be_skewed(rows, keys, limit)
        and not _find_groups_over_limit(rows, keys, limit).isEmpty()
    )


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """The keys and sizes of the groups with more than ``limit`` rows, or ``None`` if there are none."""
    if not _may_be_skewed(rows, keys, limit):
        return None
    crowded = materialize(_find_groups_over_limit(rows, keys, limit))
    return None if crowded.isEmpty() else crowded


def split_skewed_rows(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups up to ``limit`` rows, and the rows of larger groups if there are any."""
    crowded = find_skewed_groups(rows, keys, limit)
    return (rows, None) if crowded is None else split_by_key_match(rows, crowded, keys)


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], size: int, per_task: int
) -> DataFrame:
    """Shuffle rows by ``keys`` to so many tasks that each gets about ``per_task`` of their whole ``size``, or less."""
    return rows.repartition(
        max(size // per_task + 1, rows.sparkSession.sparkContext.defaultParallelism),
        *keys,
    )


def _may_be_skewed(rows: DataFrame, keys: Sequence[str], limit: int) -> bool:
    """Counting without the last key shuffles far less, and usually rules out a crowd already."""
    return not _find_groups_over_limit(rows, keys[:-1], limit).isEmpty()


def _find_groups_over_limit(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias(GROUP_ROWS))
        .filter(f"{GROUP_ROWS} > {limit}")
    )
