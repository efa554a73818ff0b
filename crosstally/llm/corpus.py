"""Corpus readers and the input-handling rules shared by every operator in this package.

* A document is identified by its integer ``doc_id``. Rows with a null ``doc_id`` are dropped.
* Rows are deduplicated by ``doc_id``, keeping the row with the lexicographically greatest text.
* Null text is treated as empty. Texts are processed whole, so a task needs enough memory for the longest one.
* Operators select only the columns they need, so extra input columns never cause name collisions.
* An empty table produces an empty result with the usual schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.storage.files import Location, escape_glob

MAX_BROADCAST_BYTES = 32 << 20
# A single file of up to this size is usually one row group, which only one task can read.
SMALL_FILE_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(escape_glob(_table_path(data_dir, name)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across all cores if it is a single small file."""
    docs = read_table(spark, data_dir, "documents")
    location = Location(spark, _table_path(data_dir, "documents"))
    is_small_file = (
        location.is_file() and next(location.files()).size <= SMALL_FILE_BYTES
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if is_small_file
        else docs
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``. Checks IDs first to avoid shuffling text when there are no duplicates."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_text_row = F.max_by(F.struct("*"), F.coalesce("text", F.lit("")))
    return docs.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return a unique ``doc_id`` and a non-null ``text`` for every document."""
    deduplicated = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    return deduplicated.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the JSON-serialized size of ``df`` is at most :data:`MAX_BROADCAST_BYTES`."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
