"""Build hierarchies from independently discovered sums.

A ``sums`` DataFrame has a ``total``, an array of its ``parts``, and the number of supporting ``matches``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.storage.scratch import materialize


def select_consistent_sums(sums: DataFrame) -> DataFrame:
    """Select the best sum for each total, then break each cycle by dropping its sum with the fewest matches.

    Two items that are always equal match equally well in both directions; the higher code is kept as the total.
    """
    rank_key = F.struct("matches", (-F.size("parts")).alias("brevity"), "parts")
    best_sums = materialize(
        sums.groupBy("total")
        .agg(F.max(rank_key).alias("best"))
        .select("total", "best.*")
        .drop("brevity")
    )
    cycles = _find_descendant_paths(best_sums).filter("item = total")
    return materialize(
        best_sums.join(cycles.select("weakest.total"), "total", "left_anti")
    )


def nest_sums(sums: DataFrame) -> DataFrame:
    """Rewrite the sums from :func:`select_consistent_sums` using as few subtotals as possible, as ``total, parts``.

    A rewrite is rejected if it mixes hierarchies, that is, if a remaining leaf item also belongs to a total that does
    not contain this one.
    """
    leaf_paths = _find_descendant_paths(sums).join(
        sums.select(F.col("total").alias("item")), "item", "left_anti"
    )
    flattened = materialize(
        leaf_paths.groupBy("total").agg(F.collect_list("item").alias("leaves"))
    )
    by_leaf = flattened.withColumn("leaf", F.explode("leaves"))
    overlapping_pairs = (
        by_leaf.join(by_leaf.toDF("other", "other_leaves", "leaf"), "leaf")
        .drop("leaf")
        .distinct()
    )

    shared_leaves = F.array_intersect("leaves", "other_leaves")
    is_superset = F.size(shared_leaves) == F.size("leaves")
    is_subset = F.size(shared_leaves) == F.size("other_leaves")
    size_sort_key = F.struct(
        (-F.size(shared_leaves)).alias("order"), "other", "other_leaves"
    )
    overlaps_by_total = overlapping_pairs.groupBy("total", "leaves").agg(
        F.sort_array(
            F.collect_list(F.when(is_subset & ~is_superset, size_sort_key))
        ).alias("inner"),
        F.flatten(F.collect_list(F.when(~is_superset, shared_leaves))).alias("claimed"),
    )

    rewrites = F.transform(
        "inner",
        lambda first: F.aggregate(
            "inner", _substitute_subtotal(F.col("leaves"), first), _substitute_subtotal
        ),
    )
    valid_rewrites = F.filter(
        rewrites, lambda rewrite: ~F.arrays_overlap(rewrite, "claimed")
    )
    shortest = F.aggregate(
        valid_rewrites,
        "leaves",
        lambda acc, x: F.when(F.size(x) < F.size(acc), x).otherwise(acc),
    )
    has_duplicate_leaves = F.size(F.array_distinct("leaves")) < F.size("leaves")
    parts = F.when(has_duplicate_leaves, F.col("parts")).otherwise(
        F.sort_array(shortest)
    )
    return sums.join(overlaps_by_total, "total").select("total", parts.alias("parts"))


def _substitute_subtotal(parts: Column, inner: Column) -> Column:
    """Replace the leaves of subtotal ``inner`` with the subtotal itself, if all of them are still in ``parts``."""
    has_all_leaves = F.size(F.array_except(inner.other_leaves, parts)) == 0
    return F.when(
        has_all_leaves,
        F.array_append(F.array_except(parts, inner.other_leaves), inner.other),
    ).otherwise(parts)


def _find_descendant_paths(sums: DataFrame) -> DataFrame:
    """Return one row per path from a ``total`` to a descendant ``item``, stopping at cycles.

    ``weakest`` identifies the sum with the fewest matches along the path.
    """
    edges = sums.select(
        "total",
        F.explode("parts").alias("item"),
        F.struct("matches", "total").alias("weakest"),
    )
    paths_by_depth = [edges.withColumn("passed", F.array("total"))]
    while not paths_by_depth[-1].isEmpty():
        extended_paths = (
            paths_by_depth[-1]
            .filter(~F.array_contains("passed", F.col("item")))
            .join(edges.toDF("item", "part", "step"), "item")
            .withColumn("passed", F.array_append("passed", F.col("item")))
            .selectExpr(
                "total", "part AS item", "least(weakest, step) AS weakest", "passed"
            )
        )
        paths_by_depth.append(materialize(extended_paths))
    return reduce(DataFrame.union, paths_by_depth)
