"""Chosen-path trees, which bucket sets so that pairs with a given Jaccard similarity collide with a known probability.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each set is represented by a
signature of :data:`NUM_MINHASH_TOKENS` MinHash tokens. Each tree node samples ``1 / threshold`` signature positions on
average and partitions its sets by the token at each position. A pair at the threshold is therefore expected to share
one child of every node it reaches, while less similar pairs are quickly separated.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.llm.corpus import broadcast_if_small
from crosstally.storage.scratch import materialize

NUM_MINHASH_TOKENS = 128
# Compute bucket sizes only after every second split to halve the number of shuffles.
SPLITS_PER_PASS = 2
# Tree depth, in passes, assumed when choosing the initial number of trees.
PLANNED_PASSES = 4
# Stop splitting once a bucket's average similarity reaches this fraction of the threshold: most pairs are true matches.
DENSE_SHARE = 0.75
_SAMPLED_BITS = 32


def build_leaf_buckets(
    sets: DataFrame, threshold: float, recall: float, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build independent trees over ``sets`` (``doc_id, copies, weight, tokens``) until the target ``recall`` is met.

    A node is a leaf if it has at most ``bucket_size`` sets or is dense. Every split can separate a matching pair, so
    more trees are added if any grow deeper than planned.

    Returns ``node, weight`` for leaves with two or more sets, and ``node, doc_id, copies, weight`` for the members of
    those leaves and of internal nodes. Leaves with identical members are deduplicated.
    """
    all_leaves = []
    all_members = []
    num_trees = 0
    max_passes = PLANNED_PASSES
    while num_trees < (
        required_trees := required_tree_count(threshold, recall, max_passes)
    ):
        trees = sets.withColumn(
            "node", F.explode(F.sequence(F.lit(num_trees + 1), F.lit(required_trees)))
        )
        for num_passes, (leaves, members) in enumerate(
            _grow(trees, sets, threshold, bucket_size), 1
        ):
            all_leaves.append(leaves)
            all_members.append(members)
            max_passes = max(max_passes, num_passes)
        num_trees = required_trees
    leaves = (
        reduce(DataFrame.union, all_leaves)
        .groupBy("members", "size", "weight")
        .agg(F.min("node").alias("node"))
    )
    return materialize(leaves.select("node", "weight")), reduce(
        DataFrame.union, all_members
    )


def merge_large_leaves(
    large_leaves: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge large leaves by their members' most common largest leaf, and return the new leaves and their members.

    A group of near-duplicates has a leaf in every tree and would otherwise be processed once per tree.
    """
    leaf_weights = large_leaves.select("node", F.struct("weight", "node").alias("leaf"))
    sets = materialize(
        members.join(broadcast_if_small(leaf_weights), "node")
        .groupBy("doc_id", "copies", "weight")
        .agg(F.max("leaf").node.alias("largest"), F.collect_list("node").alias("nodes"))
    )
    exploded = sets.withColumn("leaf", F.explode("nodes"))
    targets = materialize(
        exploded.groupBy("leaf").agg(
            F.xxhash64(F.mode("largest", deterministic=True)).alias("node")
        )
    )
    merged = materialize(
        exploded.join(broadcast_if_small(targets), "leaf")
        .select(members.columns)
        .distinct()
    )
    return (
        materialize(merged.groupBy("node").agg(F.sum("weight").alias("weight"))),
        merged,
    )


def min_matching_tokens(threshold: float, recall: float) -> int:
    """Return the number of matching tokens a candidate pair needs. The cutoff gets 1% of the false-negative budget."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    if min_matches := int(
        np.searchsorted(
            np.cumsum(_token_match_probabilities(threshold)), (1 - recall) / 100
        )
    ):
        return min_matches
    raise ValueError(
        f"{NUM_MINHASH_TOKENS} tokens cannot reach a recall of {recall} at a similarity of {threshold}."
    )


def required_tree_count(threshold: float, recall: float, num_passes: int) -> int:
    """Return the number of trees needed to achieve ``recall`` for pairs at ``threshold`` after ``num_passes``."""
    match_counts = np.arange(NUM_MINHASH_TOKENS + 1)
    match_probs = _token_match_probabilities(threshold)
    extra_prob, num_branches = math.modf(1 / threshold)
    survival_prob = (match_counts >= min_matching_tokens(threshold, recall)).astype(
        float
    )
    for _ in range(num_passes * SPLITS_PER_PASS):
        branch_miss_prob = 1 - survival_prob * match_counts / NUM_MINHASH_TOKENS
        survival_prob = 1 - branch_miss_prob**num_branches * (
            1 - extra_prob + extra_prob * branch_miss_prob
        )
    return next(
        num_trees
        for num_trees in count(1)
        if match_probs @ (1 - (1 - survival_prob) ** num_trees) >= recall
    )


def _token_match_probabilities(similarity: float) -> np.ndarray:
    match_counts = range(NUM_MINHASH_TOKENS + 1)
    return np.array(
        [
            math.comb(NUM_MINHASH_TOKENS, k)
            * similarity**k
            * (1 - similarity) ** (NUM_MINHASH_TOKENS - k)
            for k in match_counts
        ]
    )


def _grow(
    nodes: DataFrame, sets: DataFrame, threshold: float, bucket_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the leaves and members of each pass. Only sets in large, sparse buckets continue to the next pass."""
    is_large = F.col("size") > bucket_size
    while True:
        for _ in range(SPLITS_PER_PASS):
            nodes = _split_nodes(nodes, threshold)
        buckets = nodes.groupBy("node").agg(
            F.count("*").alias("size"),
            F.sum("weight").alias("weight"),
            F.bit_xor(F.xxhash64("doc_id")).alias("members"),
        )
        buckets = materialize(buckets.filter("size > 1"))
        members = nodes.select("node", "doc_id", "copies", "weight")
        members = materialize(members.join(buckets.select("node", "size"), "node"))
        if buckets.filter(is_large).isEmpty():
            yield buckets, members.drop("size")
            return
        large_bucket_docs = (
            members.filter(is_large)
            .groupBy("doc_id")
            .agg(F.collect_list("node").alias("nodes"))
        )
        sets = materialize(large_bucket_docs.join(sets.drop("nodes"), "doc_id"))
        nodes = sets.withColumn("node", F.explode("nodes")).drop("nodes")
        similarities = nodes.groupBy("node").agg(
            _average_similarity().alias("similarity")
        )
        sparse_buckets = materialize(
            similarities.filter(F.col("similarity") < DENSE_SHARE * threshold)
        )
        if sparse_buckets.isEmpty():
            yield buckets, members.drop("size")
            return
        sparse_buckets = broadcast_if_small(sparse_buckets)
        yield buckets.join(sparse_buckets, "node", "left_anti"), members.drop("size")
        nodes = nodes.join(sparse_buckets, "node", "left_semi")


def _split_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to child nodes. Sampling is seeded by node ID, so all sets in a node use the same positions."""
    extra_prob, num_branches = math.modf(1 / threshold)
    has_extra_branch = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < extra_prob * (
        1 << 20
    )
    branch = F.explode(
        F.sequence(F.lit(1), int(num_branches) + has_extra_branch.cast("int"))
    )
    token = F.get(
        "tokens",
        F.pmod(F.xxhash64("node", "branch"), F.lit(NUM_MINHASH_TOKENS)).cast("int"),
    )
    return (
        nodes.withColumn("branch", branch)
        .withColumn("node", F.xxhash64("node", "branch", token))
        .drop("branch")
    )


def _average_similarity() -> Column:
    """Estimate a group's mean pairwise similarity from the correlation of its tokens' low bits, mapped to +1/-1."""
    squared_means = (
        f"pow(avg(2 * (tokens[{i}] & 1) - 1), 2)" for i in range(_SAMPLED_BITS)
    )
    return F.expr(" + ".join(squared_means)) / _SAMPLED_BITS
