import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.llm import arrays, sharding
from crosstally.llm.suffix_dedup import all_occurrences, remove_repeated_bytes
from crosstally.llm.suffix_sort import Suffixes
from tests.llm import brute_force
from tests.llm.making import (
    as_corpus,
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    make_repetitive_rows,
)


def build_suffixes(text: bytes) -> Suffixes:
    starts = np.arange(len(text))
    return Suffixes(np.frombuffer(text, np.uint8), starts, len(text) - starts)


@settings(deadline=None, database=None)
@given(st.text("ab\x00", max_size=120).map(str.encode))
def test_suffix_sort_matches_lexicographic_order(text):
    assert build_suffixes(text).sort()[0].tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_detects_hash_collisions_and_retries_with_next_base():
    text = b"abbabaabbaababbabaababbaabbabaab" * 3
    # With a hash base of 1, all permutations of a string collide.
    with pytest.raises(RuntimeError):
        build_suffixes(text).sort([1])
    assert build_suffixes(text).sort([1, 257])[0].tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=80), min_size=1, max_size=5),
    st.integers(1, 14),
)
def test_repeated_bytes_within_shard_match_brute_force(texts, min_length):
    data, bounds = arrays.concat_bytes([text.encode() for text in texts])
    repeated_offsets = {
        offset
        for span in zip(*all_occurrences(data, bounds, min_length))
        for offset in range(*span)
    }
    expected = brute_force.find_repeated_bytes(dict(enumerate(texts)), min_length)
    assert repeated_offsets == {
        bounds[i] + offset for i, offsets in expected.items() for offset in offsets
    }


@pytest.mark.parametrize(
    "shard_bytes, probe_share", [(1 << 20, 1.0), (8000, 0.0), (8000, 1.0)]
)
def test_matches_brute_force_regardless_of_sharding(
    spark, monkeypatch, shard_bytes, probe_share
):
    monkeypatch.setattr(sharding, "PROBE_SHARE", probe_share)
    rows = make_repetitive_rows() + make_edge_case_rows()
    corpus = as_corpus(rows)
    result = collect_by_id(
        remove_repeated_bytes(make_documents(spark, rows), shard_bytes=shard_bytes)
    )
    assert result.keys() == corpus.keys()
    for doc_id, removed_offsets in brute_force.find_repeated_bytes(corpus, 400).items():
        row, text = result[doc_id], corpus[doc_id].encode()
        assert {
            offset for span in row.removed for offset in range(*span)
        } == removed_offsets
        assert len(row.removed) == sum(
            offset - 1 not in removed_offsets for offset in removed_offsets
        )
        assert (row.n_bytes, row.kept) == (
            len(text),
            bytes(byte for i, byte in enumerate(text) if i not in removed_offsets),
        )


def test_empty_table(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).collect() == []
