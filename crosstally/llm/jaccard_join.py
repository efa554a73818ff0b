"""Self-join documents on the Jaccard similarity of their word n-grams, using the chosen-path method.

Exact duplicates are first collapsed into one set. :mod:`crosstally.llm.chosen_path` buckets the sets into leaves, and
each leaf is compared by brute force. A leaf that remains large is a group of near-duplicates:
:mod:`crosstally.llm.cliques` handles its closest members without pairwise comparisons, and the remaining work is split
into tiles of bounded size that are distributed across tasks.

Each pair is assigned to its clique, or otherwise to the largest leaf containing both sets, so it is counted only once.
Tiles are processed in two stages: compact sketches identify documents with a candidate match, then only those texts are
fetched for exact verification. A tile emits one count and one edge per document rather than every matching pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.llm import arrays
from crosstally.llm.batches import map_batches, map_groups, slice_text_batches
from crosstally.llm.chosen_path import (
    NUM_MINHASH_TOKENS,
    merge_large_leaves,
    min_matching_tokens,
    build_leaf_buckets,
)
from crosstally.llm.cliques import (
    build_clique_links,
    find_cliques,
    assign_random_blocks,
)
from crosstally.llm.components import find_component_roots, find_local_component_roots
from crosstally.llm.corpus import broadcast_if_small, select_texts
from crosstally.llm.shingles import hash_shingles, compute_minhashes, count_overlaps
from crosstally.storage.scratch import materialize, materialize_and_clean_up

# Approximate per-block limits on text bytes and document count. A tile compares two blocks of a leaf.
BLOCK_BYTES, BLOCK_DOCS = 1 << 20, 256

_BOTH_SIDES, _LEFT, _RIGHT = range(3)
_PAIR_BATCH_SIZE = 4096
_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "bytes": pa.int64(),
        "tokens": pa.list_(pa.int32()),
    }
)
_TILE_MEMBER_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "doc_id": pa.int64(),
        "side": pa.int32(),
        "earlier": pa.list_(pa.int64()),
        "copies": pa.int64(),
    }
)
_LINK_SCHEMA = pa.schema(
    {"child": pa.int64(), "parent": pa.int64(), "links": pa.int64()}
)


def find_similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    gram_words: int = 5,
    recall: float = 0.99,
    bucket_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, class_id, n_links, n_copies`` for every document.

    Two documents are linked if their sets of hashed ``gram_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. ``class_id`` is the smallest ID in the document's connected component. ``n_links`` counts the other
    documents it is linked to, and ``n_copies`` counts the exact duplicates among them.

    There are no false positives. A pair at the threshold is found with probability at least ``recall``, and more
    similar pairs are missed far less often. Buckets of up to ``bucket_size`` sets are compared by brute force.

    Words are split on ASCII whitespace without normalization. A text with fewer than ``gram_words`` words is a single
    shingle. A null text or one with no words has no links. See :mod:`crosstally.llm.corpus` for input-handling rules.
    """
    min_matches = min_matching_tokens(threshold, recall)
    corpus = select_texts(docs).withColumn("text", F.col("text").cast("binary"))

    def compute_classes() -> DataFrame:
        with_digest = corpus.withColumn("digest", F.unhex(F.sha2("text", 256)))
        signatures = materialize(
            map_batches(
                with_digest,
                partial(_compute_signatures, gram_words=gram_words),
                _SIGNATURE_SCHEMA,
            )
        )
        sets = materialize(_deduplicate_sets(signatures))
        leaves, members = build_leaf_buckets(sets, threshold, recall, bucket_size)

        is_large = F.col("weight") > BLOCK_BYTES
        merged_leaves, merged_members = merge_large_leaves(
            leaves.filter(is_large), members
        )
        cliques = find_cliques(
            corpus,
            assign_random_blocks(merged_leaves, merged_members, BLOCK_BYTES),
            threshold,
            gram_words,
        )
        leaves = leaves.filter(~is_large).union(merged_leaves)
        members = members.union(merged_members)
        members = members.join(
            broadcast_if_small(cliques.select("doc_id", "clique")), "doc_id", "left"
        )

        tile_members = _seats(
            sets, materialize(_plan_leaf_blocks(leaves, members)), members
        )
        candidates = map_groups(
            tile_members,
            partial(_filter_candidates, fewest_equal=min_matches),
            _TILE_MEMBER_SCHEMA,
            uneven=True,
        )
        with_text = candidates.join(corpus, "doc_id").select(
            *_TILE_MEMBER_SCHEMA.names, "text"
        )
        compare_tile = partial(_compare, threshold=threshold, gram_words=gram_words)
        links = map_groups(with_text, compare_tile, _LINK_SCHEMA, uneven=True)
        return _label_documents(
            signatures,
            sets,
            materialize(links.unionByName(build_clique_links(cliques))),
        )

    return materialize_and_clean_up(compute_classes)


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate by digest, keeping the smallest ID and dropping texts with no words.

    ``weight`` is the number of bytes a set counts toward the block size.
    """
    return (
        signatures.filter(F.size("tokens") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.greatest(F.max("bytes"), F.lit(BLOCK_BYTES // BLOCK_DOCS)).alias(
                "weight"
            ),
            F.any_value("tokens").alias("tokens"),
        )
    )


def _label_documents(
    signatures: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Propagate each deduplicated set's class ID and link counts to all documents with the same digest."""
    roots = find_component_roots(
        links.filter("parent < child").select("child", "parent")
    )
    combined = (
        sets.select(
            F.col("doc_id").alias("child"),
            F.col("doc_id").alias("parent"),
            "digest",
            "copies",
        )
        .unionByName(roots, allowMissingColumns=True)
        .unionByName(links, allowMissingColumns=True)
    )
    set_labels = combined.groupBy("child").agg(
        F.max("digest").alias("digest"),
        F.min("parent").alias("class_id"),
        (F.zeroifnull(F.sum("links")) + F.max("copies") - 1).alias("n_links"),
        (F.max("copies") - 1).alias("n_copies"),
    )
    return signatures.join(materialize(set_labels), "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        *(F.zeroifnull(name).alias(name) for name in ("n_links", "n_copies")),
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], gram_words: int
) -> Iterator[pa.RecordBatch]:
    """Compute the MinHash signature of each text. Texts with no words get an empty signature."""
    for batch in slice_text_batches(batches):
        data, byte_offsets = arrays.text_bytes(batch["text"])
        hashes, offsets = hash_shingles(data, byte_offsets, gram_words)
        has_words = np.diff(offsets) > 0
        tokens = compute_minhashes(hashes, offsets[:-1][has_words], NUM_MINHASH_TOKENS)
        signatures = pa.ListArray.from_arrays(
            arrays.counts_to_bounds(has_words * NUM_MINHASH_TOKENS), tokens.ravel()
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["digest"], np.diff(byte_offsets), signatures],
            _SIGNATURE_SCHEMA,
        )


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_BYTES)


def _plan_leaf_blocks(leaves: DataFrame, members: DataFrame) -> DataFrame:
    """Return the block layout of each leaf as ``node, main, loose, blocks``.

    The first ``loose`` blocks hold all sets outside ``main``, the leaf's largest clique. Leaves entirely within one
    clique need no comparisons and are dropped.
    """
    clique_weights = (
        members.filter("clique IS NOT NULL")
        .groupBy("node", "clique")
        .agg(F.sum("weight").alias("weight"))
    )
    main_cliques = clique_weights.groupBy("node").agg(
        F.max(F.struct("weight", "clique")).alias("share")
    )
    main_weight = F.zeroifnull("share.weight")
    num_loose = _block_count(F.col("weight") - main_weight)
    layout = {
        "main": F.col("share.clique"),
        "loose": num_loose,
        "blocks": num_loose + _block_count(main_weight),
    }
    return (
        leaves.join(main_cliques, "node", "left")
        .withColumns(layout)
        .select("node", *layout)
        .filter("loose > 0")
    )


def _seats(sets: DataFrame, layout: DataFrame, members: DataFrame) -> DataFrame:
    """Assign sets to tiles, returning one row per set per tile.

    ``earlier`` lists the set's higher-priority leaves and its clique. ``sketch`` holds one byte per MinHash token.
    """
    sorted_leaves = F.sort_array(
        F.collect_list(F.struct("blocks", "node", "main", "loose")), asc=False
    ).alias("leaves")
    doc_leaves = (
        members.join(layout, "node")
        .groupBy("doc_id")
        .agg(sorted_leaves, F.max("clique").alias("clique"))
    )
    sketch = F.expr("transform(tokens, token -> tinyint((token & 255) - 128))")
    earlier = F.array_compact(
        F.array_append(F.slice("nodes", 1, F.col("place")), F.col("clique"))
    )

    doc_hash = F.xxhash64("doc_id")
    num_loose = F.col("loose")
    num_blocks = F.col("blocks")
    in_main = F.col("clique") == F.col("main")
    own_block = F.when(
        in_main, num_loose + F.pmod(doc_hash, num_blocks - num_loose)
    ).otherwise(F.pmod(doc_hash, num_loose))
    other_block = F.col("other")
    return (
        doc_leaves.join(
            sets.select("doc_id", "copies", sketch.alias("sketch")), "doc_id"
        )
        .select(
            "*",
            F.col("leaves.node").alias("nodes"),
            F.posexplode("leaves").alias("place", "leaf"),
        )
        .select(
            "doc_id", "copies", "sketch", "clique", "leaf.*", earlier.alias("earlier")
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(in_main, num_loose).otherwise(num_blocks) - 1
                )
            ),
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "node",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ),
        )
        .withColumn(
            "side",
            F.when(own_block < other_block, _LEFT)
            .when(own_block > other_block, _RIGHT)
            .otherwise(_BOTH_SIDES),
        )
        .select(*_TILE_MEMBER_SCHEMA.names, "sketch")
    )


def _filter_candidates(tile: list[tuple], fewest_equal: int) -> Iterator[tuple]:
    """Keep the members of this tile's pairs whose sketches match in at least ``fewest_equal`` positions."""
    _, _, sides, earlier, _, sketches = zip(*tile)
    left, right, pair_mask = _find_unseen_pairs(sides, earlier)
    rows, columns = np.nonzero(pair_mask)
    sketches = np.array(sketches)
    is_candidate = np.zeros(len(tile), bool)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        a = left[rows[start : start + _PAIR_BATCH_SIZE]]
        b = right[columns[start : start + _PAIR_BATCH_SIZE]]
        is_similar = (sketches[a] == sketches[b]).view(np.uint8).sum(
            axis=1, dtype=np.uint8
        ) >= fewest_equal
        is_candidate[a[is_similar]] = is_candidate[b[is_similar]] = True
    return (tile[i][:-1] for i in np.flatnonzero(is_candidate))


def _compare(tile: list[tuple], threshold: float, gram_words: int) -> Iterator[tuple]:
    """Verify pairs by exact Jaccard similarity and yield each linked set's ID, local component root and link count."""
    _, doc_ids, sides, earlier, copies, texts = zip(*tile)
    left, right, pair_mask = _find_unseen_pairs(sides, earlier)
    overlaps, sizes = count_overlaps(
        *hash_shingles(*arrays.concat_bytes(texts), gram_words), left, right
    )
    rows, columns = np.nonzero(
        pair_mask
        & (overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold)
    )
    a = left[rows]
    b = right[columns]
    copies = np.array(copies)
    link_counts = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    roots = find_local_component_roots(len(tile), a, b)
    return (
        (doc_ids[i], doc_ids[roots[i]], int(link_counts[i]))
        for i in np.flatnonzero(link_counts)
    )


def _find_unseen_pairs(
    sides: tuple[int, ...], earlier: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Return a tile's left and right row indices, and a mask of the pairs that share no clique or earlier leaf."""
    side = np.array(sides)
    left = np.flatnonzero(side != _RIGHT)
    right = np.flatnonzero(side != _LEFT)
    offsets = arrays.counts_to_bounds([len(leaves) for leaves in earlier])
    pair_mask = (
        count_overlaps(np.concatenate(earlier).view(np.uint64), offsets, left, right)[0]
        == 0
    )
    return (
        left,
        right,
        pair_mask & (left[:, None] < right) if sides[0] == _BOTH_SIDES else pair_mask,
    )
