"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the last return documents
with their input columns, regardless of column names, and handle input edge cases as described in
:mod:`crosstally.llm.corpus`. Text that no stage modifies is returned unchanged, even if it is null.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.llm import policies
from crosstally.llm.corpus import broadcast_if_small, deduplicate_by_doc_id, read_table
from crosstally.llm.decontamination import detect_contamination
from crosstally.llm.jaccard_join import find_similarity_classes
from crosstally.llm.packing import pack_pieces
from crosstally.llm.quality_classifier import grade_documents, train_classifier
from crosstally.llm.substring_dedup import remove_repeated_passages
from crosstally.llm.tokenizing import default_tokenizer_path, tokenize_into_pieces
from crosstally.storage.scratch import materialize_and_clean_up


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents classified as toxic or low quality. All documents are kept if there are no labels."""
    return (
        train_and_grade(docs, read_table(spark, data_dir, "labels"))
        .filter("kept")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return _drop_rejected(
        docs, lambda: find_similarity_classes(docs).filter("doc_id <> class_id")
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages seen earlier in the corpus and update ``n_chars``. Drop documents that lose all their words."""
    changed_docs = remove_repeated_passages(docs).filter("n_removed > 0")
    joined = _wrap_in_struct(docs).join(changed_docs, "doc_id", "left")
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        joined.filter("n_removed IS NULL OR n_removed < n_words")
        .select(
            F.when(F.col("n_removed") > 0, updated_doc)
            .otherwise(F.col("document"))
            .alias("document")
        )
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _drop_rejected(
        docs, lambda: detect_contamination(docs, benchmark).filter("contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, their checksum and its position in a sequence."""
    return pack_pieces(tokenize_with_checksums(docs), policies.SEQUENCE_TOKENS)


def train_and_grade(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train the classifier on ``labels`` (``doc_id, quality, toxic``) and mark top-grade documents as ``kept``."""
    grade = (
        F.when(F.col("toxic") == 1, policies.TOXIC)
        .when(F.col("quality") == 0, policies.POOR)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), policies.GOOD)
    )
    return grade_documents(
        docs,
        train_classifier(docs, labels.select("doc_id", grade.alias("grade"))),
        policies.GOOD,
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces and add the CRC-32 of each piece's token ids."""
    pieces = tokenize_into_pieces(
        docs,
        default_tokenizer_path(),
        policies.SEQUENCE_TOKENS,
        policies.END_OF_DOCUMENT,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct to avoid column name collisions in joins."""
    return deduplicate_by_doc_id(docs).select("doc_id", F.struct("*").alias("document"))


def _drop_rejected(
    docs: DataFrame, find_rejected: Callable[[], DataFrame]
) -> DataFrame:
    """Drop rejected documents with an anti join. Text is shuffled only if there are too many ids to broadcast."""
    rejected_ids = materialize_and_clean_up(lambda: find_rejected().select("doc_id"))
    return (
        _wrap_in_struct(docs)
        .join(broadcast_if_small(rejected_ids), "doc_id", "left_anti")
        .select("document.*")
    )
