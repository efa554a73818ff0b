"""Skew-aware joins of two tables whose join keys should be unique but are not guaranteed to be.

A key with m rows on one side and n on the other has m times n matches. Adaptive execution balances a join by
input size, which only works while the fan-out per row is low. So these operators first look for keys that are
skewed on either side. If there are none they use a plain join; otherwise they avoid generating the pairs
where the result allows it, and spread them over many tasks where it does not.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.operators.crowds import GROUP_ROWS, ROWS_PER_TASK, find_skewed_groups
from crosstally.operators.joins import prevent_large_broadcast, split_by_key_match
from crosstally.operators.ordered import with_cumulative_weights
from crosstally.session import run_concurrently
from crosstally.storage.scratch import materialize

# A key is skewed if it has more left rows than this, or more right rows than one task should process.
MAX_FAN_OUT = 128

_ROWS_PER_SALT_BUCKET = 16
_MAX_SALT_BUCKETS = 4096


def find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], fan_out: int = MAX_FAN_OUT
) -> DataFrame | None:
    """Return the join keys that are skewed on either side, or ``None`` if there are none."""
    key_dfs = [
        groups.select(*keys)
        for groups in _find_skew_per_side(left, right, keys, fan_out)
        if groups is not None
    ]
    return reduce(DataFrame.union, key_dfs) if key_dfs else None


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Inner join with salting, for results that must list every match.

    Rows of a key that is skewed on one side are split into salt buckets, and the other side is replicated to each.
    """
    keys, salt_cols = list(keys), []
    left_skew, right_skew = _find_skew_per_side(left, right, keys, fan_out)
    if right_skew is not None:
        salt_cols.append("_right_slice")
        right, left = _salt_join_sides(
            right, left, right_skew, ROWS_PER_TASK, salt_cols[-1]
        )
    if left_skew is not None:
        salt_cols.append("_left_slice")
        left, right = _salt_join_sides(
            left, right, left_skew, _ROWS_PER_SALT_BUCKET, salt_cols[-1]
        )
    if not salt_cols:
        return prevent_large_broadcast(left).join(prevent_large_broadcast(right), keys)
    return left.hint("merge").join(right, keys + salt_cols).drop(*salt_cols)


def join_with_pair_counts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    fan_out: int = MAX_FAN_OUT,
    compress: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner join where each row represents ``pairs`` identical matches, so duplicates do not cause a row explosion.

    On each side, rows with skewed keys are deduplicated, counted in ``copies`` and passed through ``compress``.
    """
    skewed_keys = find_skewed_keys(left, right, keys, fan_out)
    if skewed_keys is None:
        return _join_with_unit_counts(left, right, keys)

    def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
        deduped = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        return materialize(compress(deduped).withColumnRenamed("copies", count_col))

    (left, skewed_left), (right, skewed_right) = split_by_key_match(
        left, skewed_keys, keys
    ), split_by_key_match(right, skewed_keys, keys)
    matches = salted_join(
        deduplicate_with_counts(skewed_left, "_left"),
        deduplicate_with_counts(skewed_right, "_right"),
        keys,
        fan_out,
    )
    weighted = matches.withColumn("pairs", F.col("_left") * F.col("_right")).drop(
        "_left", "_right"
    )
    return _join_with_unit_counts(left, right, keys).unionByName(weighted)


def compute_pairwise_differences(
    left: DataFrame, right: DataFrame, keys: Sequence[str], fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Return rows whose ``gap`` and ``absolute_gap`` sum, per key, to the totals over all matching pairs.

    Both sides must have the join keys and a non-null ``value``; ``gap`` is the left value minus the right one.
    """
    skewed_keys = find_skewed_keys(left, right, keys, fan_out)
    if skewed_keys is None:
        return _differences_by_join(left, right, keys)
    (left, skewed_left), (right, skewed_right) = split_by_key_match(
        left, skewed_keys, keys
    ), split_by_key_match(right, skewed_keys, keys)
    return _differences_by_join(left, right, keys).unionByName(
        _differences_by_rank(skewed_left, skewed_right, keys)
    )


def _find_skew_per_side(
    left: DataFrame, right: DataFrame, keys: Sequence[str], fan_out: int
) -> list[DataFrame | None]:
    skew_checks = lambda: find_skewed_groups(
        left, keys, fan_out
    ), lambda: find_skewed_groups(right, keys, ROWS_PER_TASK)
    return run_concurrently(left.sparkSession, *skew_checks)


def _salt_join_sides(
    salted: DataFrame,
    replicated: DataFrame,
    skewed_groups: DataFrame,
    rows_per_bucket: int,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    keys = skewed_groups.drop(GROUP_ROWS).columns
    num_buckets = F.least(
        F.ceil(F.coalesce(GROUP_ROWS, F.lit(1)) / rows_per_bucket),
        F.lit(_MAX_SALT_BUCKETS),
    )
    # The salt is random, so materialize it: a retried task must not assign different buckets.
    salted = materialize(
        salted.join(skewed_groups, keys, "left")
        .withColumn(salt_col, F.floor(F.rand() * num_buckets))
        .drop(GROUP_ROWS)
    )
    replicated = replicated.join(skewed_groups, keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted, replicated.drop(GROUP_ROWS)


def _join_with_unit_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return left.join(right, list(keys)).withColumn("pairs", F.lit(1).cast("long"))


def _differences_by_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    difference = F.col("value") - F.col("_other")
    matches = left.join(right.withColumnRenamed("value", "_other"), list(keys))
    return matches.select(
        *keys, difference.alias("gap"), F.abs(difference).alias("absolute_gap")
    )


def _differences_by_rank(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each value's contribution to the summed differences without generating pairs.

    For ``absolute_gap``, a value is added once per smaller value on the other side and subtracted once per larger one.
    """
    combined = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    histogram = combined.groupBy(*keys, "value").agg(
        F.count_if("is_left").cast("double").alias("lefts"),
        F.count_if(~F.col("is_left")).cast("double").alias("rights"),
    )

    def count_smaller_minus_larger(side: str) -> Column:
        return 2 * F.col(f"{side}_below") + F.col(side) - F.col(f"{side}_total")

    left_count = F.col("lefts")
    right_count = F.col("rights")
    signed_weight = left_count * F.col("rights_total") - right_count * F.col(
        "lefts_total"
    )
    abs_weight = left_count * count_smaller_minus_larger(
        "rights"
    ) + right_count * count_smaller_minus_larger("lefts")
    return (
        with_cumulative_weights(histogram, keys, "value", "lefts", "rights")
        .filter(F.col("rights_total") > 0)
        .select(
            *keys,
            (signed_weight * F.col("value")).alias("gap"),
            (abs_weight * F.col("value")).alias("absolute_gap"),
        )
    )
