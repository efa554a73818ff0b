"""Batch and streaming readers for source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from crosstally.storage.files import escape_glob


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, including late-arriving ones."""
    # By default, Spark ignores files whose modification time is more than a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into one row per file, with its ``path``, ``modified_at`` and full ``text``."""
    files = spark.read.text(escape_glob(path), wholetext=True)
    # Spark lists empty files but returns no rows for them. Keep them so an incomplete delivery is not treated as complete.
    file_paths = spark.createDataFrame(
        [(file_path,) for file_path in files.inputFiles()], "path string"
    )
    file_name = F.substring_index("path", "/", -1)
    return (
        file_paths.withColumn("name", file_name)
        .join(
            _select_text_with_metadata(files)
            .withColumn("name", file_name)
            .drop("path"),
            "name",
            "left",
        )
        .selectExpr(
            "path",
            "coalesce(modified_at, timestamp_seconds(0)) AS modified_at",
            "coalesce(text, '') AS text",
        )
    )


def _select_text_with_metadata(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified_at",
        "value AS text",
    )
