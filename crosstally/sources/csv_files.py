"""Read CSV exports from a bucket line by line, so that a file of any size can be split across many tasks.

A line break inside quotes does not end a record, and a task that starts in the middle of a file cannot know whether it
is inside quotes. Each line is therefore modeled as a transition that preserves, toggles (``swaps``) or sets (``fixes``)
the quote state. The transitions are composed within each file block, and then across blocks.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from crosstally.operators.ordered import with_cumulative_weights
from crosstally.sources import csv_exports
from crosstally.storage.files import FileEntry, Location, escape_glob
from crosstally.storage.scratch import materialize, create_step_folder

_BLOCK_KEYS = ["file_id", "block"]


def build_upload_events(
    spark: SparkSession, bucket: str, files: Sequence[FileEntry]
) -> DataFrame:
    """Build metadata-only upload events for files in a bucket. An overwritten file counts as a new upload."""
    bucket = Location(spark, bucket).qualified().rstrip("/")
    columns = {
        "upload_id": [file.identity for file in files],
        "bucket_name": [bucket] * len(files),
        "file_name": [file.path.removeprefix(f"{bucket}/") for file in files],
        "uploaded_at": pa.array(
            [1000 * file.modified_ms for file in files], pa.timestamp("us", "UTC")
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def parse_files(
    spark: SparkSession, bucket: str, files: Sequence[FileEntry]
) -> DataFrame:
    """Parse one or more files into the output schema of :func:`crosstally.sources.csv_exports.parse_uploads`."""
    lines = _with_line_no(_read_physical_lines(spark, files))
    chunk_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "text"))).text, "\n"
    )
    first_line_no = F.col("line_no") - F.col("line_no") % csv_exports.CHUNK_RECORDS
    chunks = materialize(
        lines.groupBy("file_id", first_line_no.alias("first_line_no")).agg(
            csv_exports.split_records(F.concat(chunk_text, F.lit("\n"))).alias(
                "records"
            )
        )
    )
    headers = chunks.filter("first_line_no = 0").select(
        "file_id", F.get("records", 0).alias("header_record")
    )
    file_metadata = build_upload_events(spark, bucket, files).selectExpr(
        "upload_id AS file_id", "file_name", "uploaded_at", "1L AS deliveries"
    )
    enriched_chunks = (
        file_metadata.join(headers, "file_id", "left")
        .join(chunks, "file_id", "left")
        .hint("rebalance")
    )
    return csv_exports.parse_chunks(
        enriched_chunks.fillna({"header_record": "", "first_line_no": 0})
    )


def _read_physical_lines(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Read the files into one ``file_id, block, position, text`` row per physical line.

    The result is materialized to keep positions stable, because downstream steps read them twice.
    """
    paths = [_ensure_readable_path(spark, file) for file in files]
    ids = pa.table(
        {
            "uri": [Location(spark, path).uri() for path in paths],
            "file_id": [f.identity for f in files],
        }
    )
    lines = spark.read.text([*map(escape_glob, paths)], lineSep="\n").selectExpr(
        "regexp_replace(_metadata.file_path, ':///', ':/') AS uri",
        "_metadata.file_block_start AS block",
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS line) AS position",
        "value AS text",
    )
    return materialize(lines.join(spark.createDataFrame(ids), "uri").drop("uri"))


def _ensure_readable_path(spark: SparkSession, file: FileEntry) -> str:
    """Return the file's path, or the path of a temporary copy if Spark's readers would skip it as a hidden file."""
    name = file.path.rpartition("/")[2]
    if not (name.startswith(("_", ".")) or name.endswith("._COPYING_")):
        return file.path
    copy_path = (
        f"{create_step_folder(spark).path}/copy{name.removesuffix('._COPYING_')}"
    )
    Location(spark, file.path).copy_to(Location(spark, copy_path))
    return copy_path


def _with_line_no(lines: DataFrame) -> DataFrame:
    """Add a zero-based record number as ``line_no`` and drop blank lines between records.

    A record with an unterminated quote is truncated to its first line.
    """
    text = F.col("text")
    from_unquoted = text.rlike(csv_exports.ENDS_IN_QUOTES)
    from_quoted = F.concat(F.lit('"'), text).rlike(csv_exports.ENDS_IN_QUOTES)
    transitions = {
        "fixes": F.when(from_unquoted == from_quoted, from_unquoted),
        "swaps": from_unquoted & ~from_quoted,
    }
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("position")
    lines = _compose_transitions(lines.withColumns(transitions), block_window)

    file_window = Window.partitionBy("file_id").orderBy("block")
    blocks = (
        lines.groupBy(_BLOCK_KEYS)
        .agg(F.max_by(F.struct(*transitions), "position").alias("last"))
        .select(*_BLOCK_KEYS, "last.*")
    )
    start_state = F.lag(_quote_state_after(F.lit(False)), 1, False).over(file_window)
    block_states = _compose_transitions(blocks, file_window).select(
        *_BLOCK_KEYS, start_state.alias("start")
    )

    is_continuation = F.coalesce(
        F.lag(_quote_state_after(F.col("start"))).over(block_window), "start"
    )
    record_lines = (
        lines.join(block_states, _BLOCK_KEYS)
        .withColumns(
            {
                "continues": is_continuation,
                "stays_open": _quote_state_after(F.col("start")),
            }
        )
        .filter(F.col("continues") | ~text.rlike(r"\A[ \t\r]*\z"))
        .selectExpr(
            "file_id",
            "position",
            "text",
            "int(NOT continues) AS opens",
            "int(NOT stays_open) AS closes",
        )
    )
    numbered = with_cumulative_weights(
        record_lines, ["file_id"], "position", "closes"
    ).withColumnRenamed("closes_below", "line_no")
    return numbered.filter("line_no < closes_total OR opens = 1")


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's transition with the cumulative one: a start state override, if any, and the toggle parity."""
    with_parity = transitions.withColumn(
        "swaps", F.count_if("swaps").over(window) % 2 == 1
    )
    previous_parity = F.lag("swaps", 1, False).over(window)
    rebased = with_parity.withColumn("fixes", F.col("fixes") != previous_parity)
    return rebased.withColumn("fixes", F.last("fixes", ignorenulls=True).over(window))


def _quote_state_after(start_state: Column) -> Column:
    """Return whether a quote is open after applying the row's transition to ``start_state``."""
    return F.coalesce("fixes", start_state) != F.col("swaps")
