"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from crosstally.storage.shipping import ship_library

# Arrow batches use off-heap memory in both the executor and its Python worker.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 256 << 10
_MIN_ROW_BYTES = 256


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless the session already configures it."""
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[..., Iterable[pa.RecordBatch]], schema: pa.Schema
) -> DataFrame:
    """Apply a function from this library with ``mapInArrow``, releasing unused Arrow memory after each task."""

    def apply_and_release(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply_and_release, from_arrow_schema(schema))


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: pa.Schema,
    chunk_size: int = 256,
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, converting from and to Arrow ``chunk_size`` rows at a time.

    Array values are passed as NumPy arrays. Numeric columns must not contain nulls.
    """

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                columns = batch.slice(start, chunk_size).columns
                yield from zip(
                    *(
                        column.to_numpy(zero_copy_only=False).tolist()
                        for column in columns
                    )
                )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while chunk := list(islice(results, chunk_size)):
            yield pa.record_batch(
                [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*chunk), schema.types)
                ],
                schema,
            )

    return map_batches(df, process_batches, schema)


def map_groups(
    df: DataFrame,
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: pa.Schema,
    uneven: bool = False,
) -> DataFrame:
    """Group rows by the first column and apply ``func`` to each group, sorted by the second column.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch. The caller must bound the group size.
    Set ``uneven`` for skewed groups to use range partitioning, which costs a sampling pass but balances rows per task.
    """

    def process_groups(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(sorted_rows, itemgetter(0)):
            yield from func(list(group))

    partitioned = (
        df.repartitionByRange(df.columns[0])
        if uneven
        else df.repartition(df.columns[0])
    )
    return map_rows(
        partitioned.sortWithinPartitions(df.columns[:2]), process_groups, schema, 1024
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` of ``text``. A slice may exceed this by up to one text."""
    for batch in batches:
        for start, stop in slice_bounds(batch["text"], slice_bytes):
            yield batch[start:stop]


def slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return the ``(start, stop)`` row ranges used by :func:`slice_text_batches`."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_ROW_BYTES)
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )
