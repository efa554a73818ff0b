import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.llm import sharding
from crosstally.llm.fm_index import FMIndex
from crosstally.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.making import (
    as_corpus,
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    make_repetitive_rows,
)

token_lists = st.lists(st.integers(0, 3), min_size=1, max_size=150)


@settings(deadline=None, database=None)
@given(token_lists, token_lists, st.integers(1, 9))
def test_matching_statistics_returns_longest_match_lengths(text, query, depth):
    text = [*text, 3]
    cyclic_text = bytes(text * (depth + 1))
    ends = range(1, len(query) + 1)
    lengths, _ = FMIndex(np.array(text), depth).matching_statistics(
        np.array(query), np.array(ends)
    )
    expected = [
        max(
            n
            for n in range(min(end, depth) + 1)
            if bytes(query[end - n : end]) in cyclic_text
        )
        for end in ends
    ]
    assert lengths.tolist() == expected


@pytest.mark.parametrize(
    "shard_bytes, probe_share", [(1 << 20, 1.0), (600, 0.0), (600, 1.0)]
)
def test_matches_brute_force_regardless_of_sharding(
    spark, monkeypatch, shard_bytes, probe_share
):
    monkeypatch.setattr(sharding, "PROBE_SHARE", probe_share)
    rows = make_repetitive_rows() + make_edge_case_rows()
    corpus = as_corpus(rows)
    result = collect_by_id(
        remove_repeated_passages(make_documents(spark, rows), shard_bytes=shard_bytes)
    )
    expected = brute_force.remove_repeated_windows(corpus, 20)
    assert {
        doc_id: brute_force.words(row.text) for doc_id, row in result.items()
    } == expected
    for doc_id, row in result.items():
        assert (
            row.n_words
            == len(brute_force.words(corpus[doc_id]))
            == len(expected[doc_id]) + row.n_removed
        )


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [(2, "é\na  b c\nz\t"), (1, "a b c"), (3, "A b c")]
    result = collect_by_id(
        remove_repeated_passages(make_documents(spark, rows), min_words=3)
    )
    assert [(result[i].text, result[i].removed) for i in (1, 2, 3)] == [
        ("a b c", []),
        ("é\nz\t", [(3, 9)]),
        ("A b c", []),
    ]


def test_result_is_unchanged_after_shuffle_output_loss(spark):
    result = remove_repeated_passages(make_documents(spark, make_repetitive_rows()))
    expected = collect_by_id(result)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_by_id(result) == expected


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
