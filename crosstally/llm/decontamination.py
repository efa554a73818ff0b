"""Finding benchmark passages in training documents, by phrase search in :mod:`crosstally.llm.positional_index`.

The texts are read once, to index the words that the benchmark uses. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.llm.expressions import covered_length, indices, let, extract_terms
from crosstally.llm.positional_index import PositionalIndex

WINDOW_WORDS = 13
# A document is contaminated if at least one word in so many is hit.
CONTAMINATION_RATIO_DENOMINATOR = 20


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids, contaminated`` for every document.

    A word is hit if it lies in a match of one of the :func:`benchmark_phrases`, whose words may be ``slop`` places out
    of line. ``item_ids`` are the distinct items with a match, in ascending order. An item without an id hits words but
    is not listed, and a repeated item counts once. A null or empty text has no words and is clean, as is everything if
    the benchmark is empty. Odd rows are treated as :mod:`crosstally.llm.corpus` says.
    """
    index = PositionalIndex.build(
        docs, benchmark.select(F.explode(extract_terms(F.col("text"))).alias("term"))
    )
    hits = (
        index.search(extract_benchmark_phrases(benchmark, window), slop)
        .groupBy("doc_id")
        .agg(
            covered_length(F.collect_set(F.struct("start", "stop"))).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    n_hit = F.col("n_hit")
    return (
        index.lengths()
        .join(hits, "doc_id", "left")
        .withColumns(
            {
                "n_hit": F.coalesce(n_hit, F.lit(0)),
                "item_ids": F.coalesce("item_ids", F.array()),
            }
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (CONTAMINATION_RATIO_DENOMINATOR * n_hit >= F.col("n_words")),
        )
    )


def extract_benchmark_phrases(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Each distinct run of ``window`` words of the items (``item_id, text``) as ``phrase, item_ids``.

    An item with fewer words is one phrase, and an item without words is none.
    """

    def runs(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window))
        starts = indices(F.least(F.size(words), F.size(words) - length + 1))
        return F.transform(
            starts,
            lambda start: F.transform(
                indices(length), lambda offset: words[start + offset]
            ),
        )

    phrases = benchmark.select(
        "item_id",
        F.explode(let(extract_terms(F.coalesce("text", F.lit(""))), runs)).alias(
            "phrase"
        ),
    )
    return phrases.groupBy("phrase").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
