"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.llm import stages
from crosstally.llm.corpus import read_documents
from crosstally.storage.scratch import materialize_and_clean_up

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("jaccard_join", stages.drop_near_duplicates),
    ("substring_dedup", stages.drop_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a data directory.

    Each stage writes its output to the shared directory as Parquet. That output is deleted once the next stage finishes.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_documents(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
