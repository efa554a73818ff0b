"""Partition a corpus into small shards so that identical text windows are always co-located.

An index only finds repeats within the text it was built on, and comparing all pairs of shards would take quadratic
time. The corpus is therefore partitioned by content:

1. Each window selects its *anchor*, the n-gram with the smallest hash (its minimizer). Identical windows share an
   anchor, as do most consecutive ones, so a document splits into runs of windows. Only their hashes and offsets are
   shuffled.
2. A run whose anchor no other window selected cannot contain a repeat. The text of every other run is extracted as an
   *excerpt* and routed to its anchor's shard.
3. A shard holds complete anchor groups, up to :data:`SHARD_BYTES`. The caller's index finds the repeats in it.

Three skew mitigations keep a common passage (say, one in a third of all documents) from overloading a single task.
Windows avoid anchors that are frequent in a sample, so those extending beyond the passage get different keys. At most
two copies of an excerpt are forwarded per task, or across all tasks if its anchor is frequent. Any group that still
exceeds the shard size is repartitioned by individual window. None of these affects the result.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.llm import arrays
from crosstally.llm.batches import map_batches, map_rows, slice_text_batches

SHARD_BYTES = 1 << 20
MAX_RUN_WINDOWS = 4096
REMEMBERED_BYTES = 16 << 20
# Sample fraction and minimum sampled count for avoiding an anchor, equivalent to a few hundred occurrences overall.
PROBE_SHARE, PROBE_COUNT = 1 / 128, 3
# Frequent anchors are broadcast as a fixed-size bitmap, limited to the most frequent to keep it sparse.
FREQUENT_TABLE_BITS, MOST_FREQUENT = 22, 1 << 19

_RUN_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "recurs": pa.bool_(),
    }
)
# A row with null text is resolved: its span is a confirmed repeat.
_EXCERPT_SCHEMA = pa.schema([*list(_RUN_SCHEMA)[:4], ("text", pa.binary())])
_Excerpt = tuple[int, int, int, int, bytes | None]

# Takes the bytes and bounds of distinct excerpts, in corpus order. Returns starts and stops of repeats in those bytes.
RepeatFinder = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class WindowConfig:
    """Window size (``length``) and anchor size (``anchor``), measured in words or bytes."""

    length: int
    anchor: int
    of_words: bool

    def split(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, Callable]:
        """Return the tokens (word hashes or bytes), their bounds, and a function mapping token spans to byte spans."""
        if not self.of_words:
            return data, bounds, lambda starts, stops: (starts, stops)
        words = arrays.split_words(data, bounds)
        hashes = arrays.span_hashes(data, words.starts, words.stops)
        return (
            hashes,
            words.bounds,
            lambda starts, stops: (words.starts[starts], words.stops[stops - 1]),
        )


def locate_repeats(
    corpus: DataFrame,
    windows: WindowConfig,
    find: RepeatFinder,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id, text, starts, stops``: binary text and its repeated spans, sorted by start. They may overlap."""
    corpus = corpus.select("doc_id", F.col("text").cast("binary"))
    frequent = corpus.sparkSession.sparkContext.broadcast(
        _build_frequent_anchor_bitmap(corpus, windows)
    )
    runs = map_batches(
        corpus, partial(_extract_runs, windows=windows, frequent=frequent), _RUN_SCHEMA
    )

    is_frequent = F.col("key") < 0
    anchor_window = Window.partitionBy(
        F.when(is_frequent, F.xxhash64("doc_id", "start")).otherwise(F.lit(0)), "key"
    )
    candidate_runs = (
        runs.withColumn("chosen", F.count("*").over(anchor_window))
        .filter((F.col("chosen") > 1) | F.col("recurs") | is_frequent)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop", "key"))).alias("runs")
        )
    )
    candidate_docs = corpus.join(candidate_runs, "doc_id").select(
        "doc_id", "text", "runs.key", "runs.start", "runs.stop"
    )
    excerpts = map_rows(
        candidate_docs.sortWithinPartitions("doc_id"),
        _extract_excerpts,
        _EXCERPT_SCHEMA,
        2048,
    )

    def repartition_and_search(
        df: DataFrame, partition_key: Column, **options
    ) -> DataFrame:
        search = partial(
            _search_shards,
            windows=windows,
            find=find,
            shard_bytes=shard_bytes,
            **options,
        )
        partitioned = df.repartition(partition_key).sortWithinPartitions(
            "key", "doc_id", "start"
        )
        return map_rows(
            partitioned,
            lambda rows: _merge_resolved_excerpts(search(rows)),
            _EXCERPT_SCHEMA,
            4096,
        )

    # Partition frequent-anchor excerpts by text first to deduplicate them, and only then by anchor.
    dedup_key = F.when(is_frequent & F.isnotnull("text"), F.xxhash64("text")).otherwise(
        F.col("key")
    )
    excerpts = repartition_and_search(
        excerpts, dedup_key, group_bytes=shard_bytes, pass_frequent=True
    )
    excerpts = repartition_and_search(excerpts, F.col("key"), group_bytes=shard_bytes)
    # Oversized groups have been rekeyed by full window hash, so no group in the final pass can be large.
    excerpts = repartition_and_search(excerpts, F.col("key"), group_bytes=math.inf)
    repeats = excerpts.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )
    spans = F.coalesce("spans", F.array())
    return corpus.join(repeats, "doc_id", "left").select(
        "doc_id", "text", spans.start.alias("starts"), spans.stop.alias("stops")
    )


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for start, stop in zip(starts.tolist(), stops.tolist()):
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = merged[-1][0], stop
    return merged


def split_around_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    """Return the segments of ``text`` before, between and after the disjoint ``spans``."""
    offsets = [0, *chain.from_iterable(spans), len(text)]
    return [text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]


def _build_frequent_anchor_bitmap(
    corpus: DataFrame, windows: WindowConfig
) -> np.ndarray:
    """Build a packed bitmap of frequent anchors, indexed by the top bits of the anchor hash."""
    schema = pa.schema({"hash": pa.int64()})

    def extract_anchor_hashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                tokens, _, _ = windows.split(*arrays.concat_bytes([text]))
                hashes = arrays.sorted_distinct(
                    arrays.rolling_hashes(tokens, windows.anchor)
                )
                yield pa.record_batch([hashes.view(np.int64)], schema)

    counts = (
        map_batches(corpus.sample(PROBE_SHARE, seed=0), extract_anchor_hashes, schema)
        .groupBy("hash")
        .count()
    )
    top_anchors = (
        counts.filter(F.col("count") >= PROBE_COUNT)
        .orderBy(F.desc("count"))
        .limit(MOST_FREQUENT)
        .toArrow()
    )
    bitmap = np.zeros(1 << FREQUENT_TABLE_BITS, bool)
    bitmap[_bitmap_slots(top_anchors["hash"].to_numpy().view(np.uint64))] = True
    return np.packbits(bitmap)


def _bitmap_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FREQUENT_TABLE_BITS)).view(np.int64)


def _extract_runs(
    batches: Iterable[pa.RecordBatch], windows: WindowConfig, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the byte span of each run. The key is negative if the run had to use a frequent anchor.

    ``recurs`` is set if the anchor occurs twice in the run, which always holds when two of its windows are identical.
    """
    frequent_bitmap = np.unpackbits(frequent.value).view(bool)
    for batch in slice_text_batches(batches):
        data, byte_bounds = arrays.text_bytes(batch["text"])
        tokens, bounds, to_byte_spans = windows.split(data, byte_bounds)
        keys = arrays.rolling_hashes(tokens, windows.anchor)
        is_frequent = frequent_bitmap.take(_bitmap_slots(keys))
        keys >>= 1
        keys[is_frequent] |= np.uint64(1 << 63)
        minimizers = arrays.sliding_minimum(keys, windows.length - windows.anchor + 1)
        doc_indices, run_starts, run_stops = arrays.window_runs(
            minimizers, bounds, windows.length
        )
        recurrences = np.flatnonzero(keys[: len(minimizers)][:-1] == minimizers[1:])
        recurs = np.searchsorted(recurrences, run_starts) < np.searchsorted(
            recurrences, run_stops - 1
        )

        n_chunks = -((run_starts - run_stops) // MAX_RUN_WINDOWS)
        doc_indices, run_starts, run_stops, recurs = (
            np.repeat(column, n_chunks)
            for column in (doc_indices, run_starts, run_stops, recurs)
        )
        run_starts += arrays.concat_ranges(0, n_chunks) * MAX_RUN_WINDOWS
        spans = to_byte_spans(
            run_starts,
            np.minimum(run_stops, run_starts + MAX_RUN_WINDOWS) + windows.length - 1,
        )
        starts, stops = (
            (offsets - byte_bounds[doc_indices]).astype(np.int32) for offsets in spans
        )
        doc_ids = batch["doc_id"].to_numpy()[doc_indices]
        yield pa.record_batch(
            [minimizers[run_starts].view(np.int64), doc_ids, starts, stops, recurs],
            _RUN_SCHEMA,
        )


def _extract_excerpts(docs: Iterator[tuple]) -> Iterator[_Excerpt]:
    excerpts = (
        (key, doc_id, start, stop, text[start:stop])
        for doc_id, text, keys, starts, stops in docs
        for key, start, stop in zip(keys.tolist(), starts.tolist(), stops.tolist())
    )
    return _merge_resolved_excerpts(_resolve_extra_duplicates(excerpts))


def _merge_resolved_excerpts(excerpts: Iterable[_Excerpt]) -> Iterator[_Excerpt]:
    """Merge consecutive resolved excerpts that overlap or are adjacent. Unresolved excerpts pass through."""
    current_doc_id = merged_start = merged_stop = None
    for excerpt in excerpts:
        _, doc_id, start, stop, text = excerpt
        if text is not None:
            yield excerpt
        elif doc_id == current_doc_id and merged_start <= start <= merged_stop:
            merged_stop = max(merged_stop, stop)
        else:
            if current_doc_id is not None:
                yield current_doc_id, current_doc_id, merged_start, merged_stop, None
            current_doc_id = doc_id
            merged_start = start
            merged_stop = stop
    if current_doc_id is not None:
        yield current_doc_id, current_doc_id, merged_start, merged_stop, None


def _mark_resolved(excerpt: _Excerpt) -> _Excerpt:
    _, doc_id, start, stop, _ = excerpt
    return doc_id, doc_id, start, stop, None


def _resolve_extra_duplicates(excerpts: Iterable[_Excerpt]) -> Iterator[_Excerpt]:
    """Mark all but the first two copies of each excerpt as resolved. Copies must arrive in corpus order.

    Later copies have the same result as the second and add no information to the index.
    """
    text_counts: dict[bytes, int] = {}
    cached_bytes = 0
    for excerpt in excerpts:
        text = excerpt[4] or b""
        text_counts[text] = count = text_counts.get(text, 0) + 1
        yield excerpt if count <= 2 else _mark_resolved(excerpt)
        if count == 1 and (cached_bytes := cached_bytes + len(text)) > REMEMBERED_BYTES:
            text_counts, cached_bytes = {}, 0


def _search_shards(
    excerpts: Iterator[_Excerpt],
    windows: WindowConfig,
    find: RepeatFinder,
    shard_bytes: int,
    group_bytes: float,
    pass_frequent: bool = False,
) -> Iterator[_Excerpt]:
    """Pack anchor groups into shards and find their repeats. Groups over ``group_bytes`` are rekeyed by window."""
    shard: list[_Excerpt] = []
    shard_size = 0
    for key, anchor_excerpts in groupby(excerpts, itemgetter(0)):
        group = _resolve_extra_duplicates(anchor_excerpts)
        unresolved = []
        group_size = 0
        if pass_frequent and key < 0:
            yield from group
            continue
        for excerpt in group:
            if (text := excerpt[4]) is None:
                yield excerpt
                continue
            unresolved.append(excerpt)
            if (group_size := group_size + len(text)) > group_bytes:
                break
        if group_size > group_bytes:
            yield from _resolve_extra_duplicates(
                _split_into_windows(chain(unresolved, group), windows)
            )
            continue
        shard.extend(unresolved)
        if (shard_size := shard_size + group_size) >= shard_bytes:
            yield from _find_shard_repeats(shard, find)
            shard, shard_size = [], 0
    if shard:
        yield from _find_shard_repeats(shard, find)


def _split_into_windows(
    excerpts: Iterable[_Excerpt], windows: WindowConfig
) -> Iterator[_Excerpt]:
    for excerpt in excerpts:
        _, doc_id, offset, _, text = excerpt
        if text is None:
            yield excerpt
            continue
        tokens, _, to_byte_spans = windows.split(*arrays.concat_bytes([text]))
        keys = arrays.rolling_hashes(tokens, windows.length).view(np.int64)
        starts, stops = to_byte_spans(
            np.arange(len(keys)), np.arange(len(keys)) + windows.length
        )
        for key, start, stop in zip(keys.tolist(), starts.tolist(), stops.tolist()):
            yield key, doc_id, offset + start, offset + stop, text[start:stop]


def _find_shard_repeats(
    shard: list[_Excerpt], find: RepeatFinder
) -> Iterator[_Excerpt]:
    _, doc_ids, offsets, _, texts = zip(*sorted(shard, key=itemgetter(1, 2)))
    data, bounds = arrays.concat_bytes(texts)
    starts, stops = find(data, bounds)
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    # Adjacent spans are not merged, since they may belong to different excerpts.
    is_span_start = starts >= np.concatenate([[0], max_stops])[:-1]
    starts = starts[is_span_start]
    stops = max_stops[np.roll(is_span_start, -1)]
    excerpt_indices = np.searchsorted(bounds, starts, "right") - 1
    shift = np.array(offsets)[excerpt_indices] - bounds[excerpt_indices]
    for i, start, stop in zip(
        excerpt_indices.tolist(), (starts + shift).tolist(), (stops + shift).tolist()
    ):
        yield doc_ids[i], doc_ids[i], start, stop, None
