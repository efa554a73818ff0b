"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crosstally.llm import arrays
from crosstally.llm.batches import map_batches, slice_text_batches
from crosstally.llm.corpus import select_texts
from crosstally.storage.files import Location

ID_BYTES = 4
# Size limit of each Python worker's token cache, about a million words. Frequent words tend to be cached first.
REMEMBERED_BYTES = 32 << 20

_SPLIT_AT_ONCE, _ENCODED_AT_ONCE = 2 << 20, 200
_PROBE_TEXT = "It's  12 naïve\twords,\n\nAND (more) \u0301x".encode()
_ENCODED_WORD_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return "file:" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian uint32 values. ``tokenizer_path``
    is a ``tokenizers`` file in any location Spark can read; it is broadcast, so executors need no local copy. A null or
    empty text produces only ``end_id``. See :mod:`crosstally.llm.corpus` for how irregular rows are handled.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Location(spark, tokenizer_path).read_text()
    )
    tokenize_batches = partial(
        _cut, definition=definition, capacity=capacity, end_id=end_id
    )
    return map_batches(select_texts(docs), tokenize_batches, _PIECE_SCHEMA)


def _cut(
    batches: Iterable[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = _get_shared_encoder(definition.value)
    end_id_bytes = _serialize_ids([end_id])
    for batch in slice_text_batches(batches, _SPLIT_AT_ONCE):
        pieces = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids += end_id_bytes
            for piece_idx, start in enumerate(range(0, len(ids) // ID_BYTES, capacity)):
                piece_bytes = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                pieces.append(
                    (
                        doc_id,
                        piece_idx,
                        start,
                        len(piece_bytes) // ID_BYTES,
                        piece_bytes,
                    )
                )
        yield pa.record_batch(list(zip(*pieces)), _PIECE_SCHEMA)


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word.

    If the tokenizer discards whitespace and never merges across it, only uncached words are encoded. This produces the
    same ids as encoding whole texts and is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_spaces = b"".join(
            map(self._as_a_whole, _PROBE_TEXT.split())
        ) == self._as_a_whole(_PROBE_TEXT)
        self._known = _ENCODED_WORD_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token ids of each text."""
        if not self._splits_at_spaces:
            return [
                self._as_a_whole(text) for text in texts.cast(pa.binary()).to_pylist()
            ]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        batches = (
            misses.slice(start, _ENCODED_AT_ONCE)
            for start in range(0, len(misses), _ENCODED_AT_ONCE)
        )
        ids = pa.chunked_array(
            map(self._together, batches), pa.binary()
        ).combine_chunks()
        new_entries = pa.table([misses, ids], schema=_ENCODED_WORD_SCHEMA)
        if len(misses) and self._known.nbytes + new_entries.nbytes <= REMEMBERED_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        lookup_table = pa.concat_tables([hits, new_entries])
        return (
            lookup_table["ids"]
            .combine_chunks()
            .take(pc.index_in(words, lookup_table["word"]))
        )

    def _together(self, words: pa.Array) -> list[bytes]:
        """Encode words in one call and split the ids by offset, at half the cost of one call per word."""
        decoded = [
            word.decode(errors="replace") + " "
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode("".join(decoded), add_special_tokens=False)
        bounds = np.searchsorted(
            [start for start, _ in encoding.offsets],
            arrays.counts_to_bounds(list(map(len, decoded))),
        )
        serialized_ids = _serialize_ids(encoding.ids)
        return [
            serialized_ids[start:stop]
            for start, stop in pairwise((bounds * ID_BYTES).tolist())
        ]

    def _as_a_whole(self, text: bytes) -> bytes:
        return _serialize_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )


def _serialize_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


_get_shared_encoder = lru_cache(maxsize=1)(CachingEncoder)
