import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crosstally.llm import tokenizing
from crosstally.llm.packing import assemble_sequences, pack_pieces
from crosstally.llm.packing_plan import plan_best_fit, plan_sequences
from crosstally.llm.tokenizing import (
    CachingEncoder,
    default_tokenizer_path,
    tokenize_into_pieces,
)
from tests.llm.making import (
    as_corpus,
    make_documents,
    make_edge_case_rows,
    make_text,
    table,
)


def read_tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def count_sequences(plan) -> int:
    return sum(repeats for _, repeats in plan)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.sampled_from([1, 2, 3, 7, 10**12]), max_size=25
    )
)
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts = Counter()
    for pattern, repeats in plan_sequences(counts, 40):
        assert (
            repeats > 0
            and 0 < sum(length * count for length, count in pattern.items()) <= 40
        )
        assigned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert assigned_counts == counts


def test_exact_fit_packing_uses_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        count_sequences(plan_best_fit(counts, 100)),
        count_sequences(plan_sequences(counts, 100)),
    ) == (11, 9)


def test_plan_for_realistic_lengths_is_near_lower_bound():
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6.4, 0.9)) + 1, 4096) for _ in range(5000)]
    assert (
        count_sequences(plan_sequences(Counter(lengths), 4096))
        <= math.ceil(sum(lengths) / 4096) + 1
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 5000)
    encoder = CachingEncoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    rng = random.Random(0)
    fragments = [
        *"  \n\t\x0b\x1c\x00\x01\u00a0\u0301\u2028aZeéΣİ7.,!<|>'s😀",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    for _ in range(1000):
        texts = [
            "".join(rng.choices([*fragments, "x" * 40], k=rng.randrange(20)))
            for _ in range(rng.randrange(5))
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rows = (
        [(i, make_text(i, i % 70)) for i in range(150)]
        + [(200 + i, "same") for i in range(300)]
        + make_edge_case_rows()
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents(spark, rows), default_tokenizer_path(), 128, end_id=1
        ),
        128,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = {}
    for piece in sorted(packed_df.collect()):
        ids = reconstructed.setdefault(piece.doc_id, [])
        assert piece.start == len(ids) == 128 * piece.piece
        ids += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()

    encode = Tokenizer.from_str(read_tokenizer_definition()).encode
    assert reconstructed == {
        i: [*encode(text, add_special_tokens=False).ids, 1]
        for i, text in as_corpus(rows).items()
    }
    sizes = [len(ids) for ids in sequences.values()]
    assert max(sizes) == 128 and sum(sizes) == sum(map(len, reconstructed.values()))
    assert len(sizes) <= math.ceil(sum(sizes) / 128) + 1


def create_pieces_df(spark, rows):
    return table(spark, rows, doc_id="int64", piece="int32", length="int64")


def test_duplicate_pieces_get_distinct_slots_and_keep_extra_columns(spark):
    extra_columns = {
        name: F.lit("extra") for name in ("rank", "row", "group", "offset")
    }
    packed_rows = pack_pieces(
        create_pieces_df(spark, [(1, 0, 5)] * 3 + [(None, None, 5)]).withColumns(
            extra_columns
        ),
        10,
    ).collect()
    assert sorted((row.sequence_id, row.offset, row.rank) for row in packed_rows) == [
        (sequence, offset, "extra") for sequence in (0, 1) for offset in (0, 5)
    ]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_pieces_df(spark, [(1, 0, 11), (2, 0, 0), (3, 0, None), (4, 0, 10)]),
            10,
        )


def test_empty_table(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents(spark, []), default_tokenizer_path(), 128, end_id=1
            ),
            128,
        ).collect()
        == []
    )
