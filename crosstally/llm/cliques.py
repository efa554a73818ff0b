"""Find cliques of near-duplicates, in which every pair is guaranteed to match, without pairwise comparisons.

Take any set ``C`` as a centroid. If two sets lack ``m1`` and ``m2`` of its elements and have ``e1`` and ``e2`` extra
elements, their Jaccard similarity is at least ``(|C| - m1 - m2) / (|C| + e1 + e2)``. This meets a threshold ``t``
whenever both satisfy ``m + t * e < |C| * (1 - t) / 2``, so all sets within that distance of a centroid form a clique.

The centroid of a block of similar sets consists of the elements found in a majority of them. Blocks from the same group
of duplicates independently compute the same centroid, whose hash is the clique ID. Each member is therefore processed
only once, regardless of group size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm import arrays
from crosstally.llm.batches import map_groups
from crosstally.llm.corpus import broadcast_if_small
from crosstally.llm.shingles import hash_shingles
from crosstally.storage.scratch import materialize

_MEMBER_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "copies", "weight", "clique"), pa.int64())
)


def assign_random_blocks(
    leaves: DataFrame, members: DataFrame, block_bytes: int
) -> DataFrame:
    """Hash each set to a block of about ``block_bytes`` in its largest leaf, as ``block, doc_id, copies, weight``."""
    leaf_weights = leaves.select("node", F.struct("weight", "node").alias("leaf"))
    block = F.xxhash64(
        "leaf.node",
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("leaf.weight") / block_bytes)),
    )
    return materialize(
        members.join(broadcast_if_small(leaf_weights), "node")
        .groupBy("doc_id", "copies", "weight")
        .agg(F.max("leaf").alias("leaf"))
        .select(block.alias("block"), "doc_id", "copies", "weight")
    )


def find_cliques(
    corpus: DataFrame, blocks: DataFrame, threshold: float, gram_words: int
) -> DataFrame:
    """Return ``doc_id, copies, weight, clique`` for the sets that are close to their block's centroid."""
    with_text = corpus.join(broadcast_if_small(blocks), "doc_id").select(
        *blocks.columns, "text"
    )
    return materialize(
        map_groups(
            with_text,
            partial(_find_clique_members, threshold=threshold, gram_words=gram_words),
            _MEMBER_SCHEMA,
        )
    )


def build_clique_links(members: DataFrame) -> DataFrame:
    """Convert clique members (``doc_id, clique, copies``) to edges (``child, parent, links``).

    ``parent`` is the smallest ID in the clique, and ``links`` is the sum of the other members' copies.
    """
    totals = members.groupBy("clique").agg(
        F.min("doc_id").alias("parent"), F.sum("copies").alias("total")
    )
    return members.join(broadcast_if_small(totals), "clique").select(
        F.col("doc_id").alias("child"),
        "parent",
        (F.col("total") - F.col("copies")).alias("links"),
    )


def find_central_clique(
    hashes: np.ndarray, offsets: np.ndarray, threshold: float
) -> tuple[int, np.ndarray]:
    """Return the hash of the sets' centroid and a mask of the sets that belong to its clique."""
    num_sets = len(offsets) - 1
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    set_indices = arrays.bounds_to_text_indices(offsets)[order]
    is_distinct = arrays.is_run_start(hashes) | arrays.is_run_start(set_indices)
    elements, frequencies = np.unique(hashes[is_distinct], return_counts=True)
    set_indices = set_indices[is_distinct]
    in_centroid = 2 * frequencies > num_sets

    centroid = elements[in_centroid]
    num_shared = np.bincount(set_indices, np.repeat(in_centroid, frequencies), num_sets)
    num_missing = len(centroid) - num_shared
    num_extra = np.bincount(set_indices, minlength=num_sets) - num_shared
    clique_id = np.bitwise_xor.reduce(centroid.view(np.int64))
    return (
        int(clique_id),
        num_missing + threshold * num_extra < len(centroid) * (1 - threshold) / 2,
    )


def _find_clique_members(
    block: list[tuple], threshold: float, gram_words: int
) -> Iterator[tuple]:
    packed_texts = arrays.concat_bytes([row[-1] for row in block])
    clique_id, is_member = find_central_clique(
        *hash_shingles(*packed_texts, gram_words), threshold
    )
    return (
        (doc_id, copies, weight, clique_id)
        for _, doc_id, copies, weight, _ in compress(block, is_member)
    )
