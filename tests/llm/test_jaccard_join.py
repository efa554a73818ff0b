import random
from itertools import combinations, compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.llm import arrays, chosen_path, jaccard_join
from crosstally.llm.chosen_path import required_tree_count
from crosstally.llm.cliques import find_central_clique
from crosstally.llm.components import find_component_roots
from crosstally.llm.jaccard_join import find_similarity_classes
from tests.llm import brute_force
from tests.llm.making import (
    as_corpus,
    collect_by_id,
    make_documents,
    replace_random_words,
    make_edge_case_rows,
    make_text,
    make_repetitive_rows,
    table,
)


def collect_similarity_classes(spark, rows, **options):
    result = collect_by_id(
        find_similarity_classes(make_documents(spark, rows), **options)
    )
    return {doc_id: (row.class_id, row.n_links) for doc_id, row in result.items()}


def test_matches_brute_force_with_split_buckets_and_tiled_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", 16)
    chain = [
        " ".join(make_text(7, 400).split()[shift : shift + 200])
        for shift in range(0, 200, 12)
    ]
    near_duplicates = [
        replace_random_words(make_text(8, 150), seed, 1 + seed % 2)
        for seed in range(70)
    ]
    rows = (
        make_repetitive_rows()
        + make_edge_case_rows()
        + list(enumerate(chain + near_duplicates + near_duplicates[:5], 6000))
    )
    assert collect_similarity_classes(
        spark, rows, bucket_size=6, recall=0.9999
    ) == brute_force.similarity_classes(as_corpus(rows))


def test_large_near_duplicate_group_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    assignment_counts = []
    assign_tiles = jaccard_join._seats
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", 100)
    monkeypatch.setattr(
        jaccard_join,
        "_seats",
        lambda *dfs: assignment_counts.append(assign_tiles(*dfs).count())
        or assign_tiles(*dfs),
    )
    near_duplicates = [
        (i, replace_random_words(make_text(9, 150), i, 1)) for i in range(5000)
    ]
    assert collect_similarity_classes(
        spark, [*near_duplicates, (9000, make_text(10, 150))]
    ) == {i: (0, 4999) for i in range(5000)} | {9000: (9000, 0)}
    assert assignment_counts == [0]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 40), max_size=6), min_size=1, max_size=12),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_central_clique_members_are_pairwise_similar(differences, threshold):
    sets = [set(range(30)) ^ difference for difference in differences]
    hashes = np.array(
        [element for elements in sets for element in [*elements, *elements]], np.uint64
    )
    _, in_clique = find_central_clique(
        hashes,
        arrays.counts_to_bounds([2 * len(elements) for elements in sets]),
        threshold,
    )
    assert all(
        len(a & b) / len(a | b) >= threshold
        for a, b in combinations(compress(sets, in_clique), 2)
    )


def test_finds_pairs_at_threshold_but_not_below(spark):
    rows = []
    for i in range(300):
        words = [f"w{i}.{j}" for j in range(54)]
        rows += [
            (2 * i, " ".join(words)),
            (2 * i + 1, " ".join(words[: 44 if i < 200 else 43])),
        ]
    result = collect_similarity_classes(spark, rows)
    assert sum(result[2 * i + 1] == (2 * i, 1) for i in range(200)) >= 198
    assert all(result[doc_id] == (doc_id, 0) for doc_id in range(400, 600))


def test_required_tree_count_increases_with_recall_and_depth():
    assert (
        required_tree_count(0.8, 0.9, 4)
        < required_tree_count(0.8, 0.99, 4)
        < required_tree_count(0.8, 0.999, 4)
    )
    assert required_tree_count(0.8, 0.99, 4) < required_tree_count(0.8, 0.99, 8)
    with pytest.raises(ValueError):
        required_tree_count(0.8, 1.0, 4)


def test_builds_more_trees_when_planned_depth_is_exceeded(spark, monkeypatch):
    row_counts, original_grow = [], chosen_path._grow
    monkeypatch.setattr(chosen_path, "PLANNED_PASSES", 0)
    monkeypatch.setattr(
        chosen_path,
        "_grow",
        lambda trees, *args: row_counts.append(trees.count())
        or original_grow(trees, *args),
    )
    assert collect_similarity_classes(
        spark,
        [(1, make_text(1, 100)), (2, replace_random_words(make_text(1, 100), 0, 1))],
    ) == {1: (1, 1), 2: (1, 1)}
    assert row_counts == [2, 2 * (required_tree_count(0.8, 0.99, 1) - 1)]


def test_connected_components_of_long_chains_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    nodes = random.Random(0).sample(range(1000), 120)
    chains = nodes[:80], nodes[80:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots = find_component_roots(
        table(spark, edges, child="int64", parent="int64")
    ).collect()
    assert sorted(roots) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_empty_table(spark):
    assert collect_similarity_classes(spark, []) == {}
