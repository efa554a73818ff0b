"""Finding licence notices by diagonal voting.

Every rolling k-gram of a document is hashed and joined to the places where a template has the same hash. Each hit votes
for a diagonal: its position in the document minus its position in the template. A verbatim notice puts all its votes on
one diagonal; each added or missing word moves the rest to a neighbouring one, so neighbours are merged into a span. The
span is verified on the words that its votes carry, so the texts are read once and only the votes are shuffled, once.
Only built-in functions are used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.llm.corpus import broadcast_if_small, select_texts
from crosstally.llm.expressions import covered_length, indices, extract_terms


def find_notices(
    docs: DataFrame,
    templates: DataFrame,
    gram_words: int = 3,
    max_drift: int = 4,
    min_score: float = 0.8,
) -> DataFrame:
    """``doc_id, n_words, notices`` for every document: its spans that match one of the ``templates`` (``label, text``).

    A notice has ``start, stop, label, template, score, exact_starts``, and places count lower-cased words from 0.
    ``score`` is the share of the template's words that the span has, in runs of ``gram_words`` or more; a shorter
    template must be there whole. Diagonals at most ``max_drift`` apart form one span, which is reported if it reaches
    ``min_score``. ``exact_starts`` lists where in the span the template stands word for word.

    Templates do not compete: if several fit one place, all are reported. Repeated templates count once, and those
    without a label or words are ignored. Null and empty texts have no words and no notices. Odd rows are treated as
    :mod:`crosstally.llm.corpus` says.
    """
    worded = (
        templates.select("label", extract_terms(F.col("text")).alias("words"))
        .filter(F.col("label").isNotNull() & (F.size("words") > 0))
        .distinct()
        .withColumns(
            {"template": F.array_join("words", " "), "template_words": F.size("words")}
        )
    )
    own_k = F.least(F.lit(gram_words), "template_words")
    gram_sizes = sorted(k for (k,) in worded.select(own_k).distinct().collect()) or [
        gram_words
    ]
    template_grams = (
        _explode_ngrams(worded, gram_sizes)
        .filter(
            (F.col("k") == own_k)
            & (F.col("position") + own_k <= F.col("template_words"))
        )
        .withColumnsRenamed({"position": "template_position", "gram": "template_gram"})
    )
    split = select_texts(docs).select(
        "doc_id", extract_terms(F.col("text")).alias("words")
    )
    # A first gram stays even if it matches nothing, and carries its document to the result.
    opens_document = (F.col("position") == 0) & (F.col("k") == gram_sizes[0])
    votes = (
        _explode_ngrams(
            split.withColumn("n_words", F.size("words").cast("long")), gram_sizes
        )
        .join(broadcast_if_small(template_grams.drop("k")), "gram_hash", "left")
        .filter(F.col("label").isNotNull() | opens_document)
    )
    notice = F.struct("start", "stop", "label", "template", "score", "exact_starts")
    return (
        _merge_diagonals_into_spans(
            _aggregate_diagonals(votes.repartition("doc_id")), max_drift
        )
        .groupBy("doc_id", "n_words")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("score") >= min_score, notice))
            ).alias("notices")
        )
    )


def _explode_ngrams(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Replace ``words`` by a row for each position and ``k`` of ``sizes``, with the next ``k`` words.

    The last grams of a text are shorter, and position 0 is there even without words.
    """
    position, k = F.col("position"), F.col("k")
    gram = [
        F.when(k > offset, F.get("words", position + offset))
        for offset in range(max(sizes))
    ]
    return (
        rows.withColumn(
            "position", F.explode(indices(F.greatest(F.size("words"), F.lit(1))))
        )
        .withColumn("k", F.explode(F.lit(sizes)))
        .withColumns(
            {"gram_hash": F.xxhash64(k, *gram), "gram": F.concat_ws(" ", *gram)}
        )
        .drop("words")
    )


def _aggregate_diagonals(votes: DataFrame) -> DataFrame:
    """Per diagonal, the parts of the template whose words are confirmed: at most one for each of its positions."""
    place = F.col("template_position")
    part = F.struct(place.alias("start"), (place + F.col("k")).alias("stop"))
    return votes.groupBy(
        "doc_id",
        "n_words",
        "label",
        "template",
        "template_words",
        "k",
        (F.col("position") - place).alias("diagonal"),
    ).agg(
        F.min("position").alias("start"),
        F.max(F.col("position") + F.col("k")).alias("stop"),
        F.collect_list(F.when(F.col("gram") == F.col("template_gram"), part)).alias(
            "confirmed"
        ),
    )


def _merge_diagonals_into_spans(diagonals: DataFrame, max_drift: int) -> DataFrame:
    in_order = Window.partitionBy("doc_id", "label", "template").orderBy("diagonal")
    opens_span = F.col("diagonal") - F.lag("diagonal").over(in_order) > max_drift
    is_verbatim = F.size("confirmed") == F.col("template_words") - F.col("k") + 1
    return (
        diagonals.withColumn("opens_span", opens_span)
        .withColumn("span", F.count_if("opens_span").over(in_order))
        .groupBy("doc_id", "n_words", "label", "template", "template_words", "span")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("stop").cast("long").alias("stop"),
            (
                covered_length(F.flatten(F.collect_set("confirmed")))
                / F.col("template_words")
            ).alias("score"),
            F.sort_array(
                F.collect_list(F.when(is_verbatim, F.col("diagonal").cast("long")))
            ).alias("exact_starts"),
        )
    )
