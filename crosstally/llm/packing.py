"""Bin packing of pieces into as few training sequences as possible, without splitting any piece.

Spark computes a histogram of piece lengths, :mod:`crosstally.llm.packing_plan` converts it into packing patterns by
exact-complement hashing, and each piece is assigned a placement from its rank among pieces of the same length. This
packs the corpus globally, while the amount of data collected or broadcast is bounded by the sequence capacity.
"""

from collections import Counter
from collections.abc import Mapping
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosstally.llm.packing_plan import Pattern, plan_sequences
from crosstally.storage.scratch import materialize

# The n pieces of each length are ranked in sqrt(n) hash buckets, or more if needed to cap buckets at about this size.
RANK_GROUP_PIECES = 10_000

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, with no gaps between pieces.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise
    ``ValueError``. Input columns are preserved, except that an existing ``sequence_id`` or ``offset`` is replaced.
    Every row, including duplicates, gets its own placement. Ties in length are broken by ``doc_id`` and ``piece``, so
    the result is independent of row order. Empty input produces empty output.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    placements = _create_df(
        pieces.sparkSession,
        _seats(plan_sequences(counts, capacity)),
        *_PLACEMENT_COLUMNS,
    )

    assigned = (
        _rank_pieces(pieces, counts)
        .join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < stop_rank")
    )
    return assigned.select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces' token IDs in offset order and return ``sequence_id, ids, doc_ids, offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces.doc_id.alias("doc_ids"),
        sorted_pieces.offset.alias("offsets"),
    )


def _rank_pieces(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Return ``row, length, rank`` with zero-based ranks per length, salting frequent lengths to avoid skew."""
    bucket_counts = [
        (length, max(isqrt(count), count // RANK_GROUP_PIECES))
        for length, count in counts.items()
    ]
    bucketed = (
        pieces.select(F.struct("*").alias("row"), "length")
        .join(
            F.broadcast(
                _create_df(pieces.sparkSession, bucket_counts, "length", "groups")
            ),
            "length",
        )
        .withColumn(
            "group", F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.col("groups"))
        )
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "group")
        .count()
        .select("length", "group", rank_offset.alias("before"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "group").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    return bucketed.join(bucket_offsets, ["length", "group"]).select(
        "row", "length", (F.col("before") + local_rank).alias("rank")
    )


def _seats(plan: list[tuple[Pattern, int]]) -> list[tuple[int, ...]]:
    """Build one placement row per pattern and length, with its rank range and starting sequence and offset."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, per_sequence in pattern.items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * n_sequences,
                    per_sequence,
                    next_sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        next_sequence_id += n_sequences
    return rows


def _create_df(
    spark: SparkSession, rows: list[tuple[int, ...]], *names: str
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(names)
    }
    return spark.createDataFrame(pa.table(columns))
