"""Jobs that run each operator on the full tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.llm import policies
from crosstally.llm.corpus import read_documents, read_table
from crosstally.llm.decontamination import detect_contamination
from crosstally.llm.expressions import words
from crosstally.llm.jaccard_join import find_similarity_classes
from crosstally.llm.license_scan import find_notices
from crosstally.llm.lm_scoring import score_documents, train_language_model
from crosstally.llm.packing import pack_pieces
from crosstally.llm.quality_rules import apply_rules
from crosstally.llm.stages import tokenize_with_checksums, train_and_grade
from crosstally.llm.substring_dedup import remove_repeated_passages
from crosstally.llm.suffix_dedup import remove_repeated_bytes
from crosstally.llm.url_filter import apply_url_rules


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule. Pages with no matching rule are allowed."""
    rules = _create_literal_df(spark, policies.URL_RULES, "host", "path", "verdict")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count at a Jaccard threshold of 0.8 on 5-word shingles."""
    return find_similarity_classes(read_documents(spark, data_dir))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence.

    Reports the number of words removed from each document and a hash of the remaining words.
    """
    retained_hash = F.sha2(F.array_join(words(F.col("text")), " "), 256)
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", retained_hash.alias("kept_sha256")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document as toxic (0), poor (1) or good (2), and keep those likely to be good."""
    return train_and_grade(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    ).drop("document")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, replacing each piece's token IDs with a checksum."""
    return pack_pieces(
        tokenize_with_checksums(read_documents(spark, data_dir)).drop("ids"),
        policies.SEQUENCE_TOKENS,
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base license phrase positions, license labels and best match score."""
    templates = _create_literal_df(
        spark, policies.BASE_LICENSE_PHRASES + policies.LICENSE_NOTICES, "label", "text"
    )
    base_phrases = [phrase for _, phrase in policies.BASE_LICENSE_PHRASES]
    base_notices = F.filter(
        "notices",
        lambda notice: notice.template.isin(base_phrases)
        & (F.size(notice.exact_starts) > 0),
    )
    starts = F.flatten(base_notices.exact_starts)
    return find_notices(read_documents(spark, data_dir), templates).select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _join_sorted_distinct(base_notices.label).alias("base_labels"),
        _join_sorted_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report each document's removed byte count and a hash of the remainder."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 13-grams, and which benchmark items match."""
    contamination = detect_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document using rules guaranteed to retain 95% of good documents in each language."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_rules(read_documents(spark, data_dir), labels).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        _join_sorted_distinct(F.col("failed_rules")).alias("failed_rules"),
        "leniency"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and return each document's pseudo-log-likelihood and perplexity."""
    docs = read_documents(spark, data_dir)
    return score_documents(docs, train_language_model(docs))


def _join_sorted_distinct(strings: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(strings)), ",")


def _create_literal_df(
    spark: SparkSession, rows: tuple[tuple[str, ...], ...], *names: str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, this does not start Python workers."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for value, name in zip(row, names)))
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
