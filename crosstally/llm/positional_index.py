"""A positional inverted index as a Parquet table, and phrase and proximity search by joins on it.

For each phrase, the postings of its rarest term say where it could start. These starts are intersected with the
offset-adjusted postings of the next rarest terms, and the few that remain with those of all its terms, in the documents
that are left. The long lists of frequent terms are thus filtered where they are read. Every shuffle is keyed by
document and position, so no term is a hot key. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.llm.corpus import broadcast_if_small, select_texts
from crosstally.llm.expressions import extract_terms
from crosstally.storage.scratch import materialize

PROBED_TERMS = 3
# No word is empty, so this term can mark the end of each document.
END_TERM = ""

_POSTING_COLUMNS = ["doc_id", "position", "term"]
_MATCH_KEYS = ["doc_id", "phrase_id", "start"]


@dataclass(frozen=True)
class PositionalIndex:
    """``postings`` has a row ``doc_id, position, term`` for each indexed word, and for the :data:`END` of each text."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index the documents in one scan: all their terms, or those in the ``term`` column of a ``vocabulary``."""
        ended = F.array_append(extract_terms(F.col("text")), END_TERM)
        postings = select_texts(docs).select(
            "doc_id", F.posexplode(ended).alias("position", "term")
        )
        if vocabulary is not None:
            wanted = (
                vocabulary.select("term")
                .union(docs.sparkSession.range(1).select(F.lit(END_TERM)))
                .distinct()
            )
            postings = postings.join(broadcast_if_small(wanted), "term", "left_semi")
        return cls(materialize(postings))

    def lengths(self) -> DataFrame:
        """``doc_id, n_words`` for every document."""
        ends = self.postings.filter(F.col("term") == END_TERM)
        return ends.select("doc_id", F.col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """``doc_id, start, stop, exact`` and the columns of ``phrases``, wherever the terms of a ``phrase`` occur.

        With a ``slop`` of 0 these are the exact phrase matches. Otherwise each word may stand up to ``slop`` places
        from where the phrase's rarest word expects it, and ``exact`` tells the two kinds apart. ``start`` and ``stop``
        enclose the matching words, counted from 0. Of equally rare words, the first counts as the rarer.
        """
        phrases = materialize(
            phrases.withColumn("phrase_id", F.monotonically_increasing_id())
        )
        words = phrases.select(
            "phrase_id", F.posexplode("phrase").alias("offset", "term")
        )
        starts = materialize(
            self._possible_starts(materialize(self._rarest(words)), slop)
        )
        return (
            self._words_in_place(starts, words, slop)
            .join(broadcast_if_small(phrases), "phrase_id")
            .filter(F.col("n_near") == F.size("phrase"))
            .withColumn("exact", F.col("n_exact") == F.size("phrase"))
            .drop("phrase_id", "n_near", "n_exact")
        )

    def _only(self, rows: DataFrame, column: str) -> DataFrame:
        """The postings of the terms or documents that occur in ``rows``."""
        return self.postings.join(
            broadcast_if_small(rows.select(column).distinct()), column, "left_semi"
        )

    def _rarest(self, words: DataFrame) -> DataFrame:
        """The words of each phrase that are rarest in the whole corpus, with their ``rank`` from 1."""
        frequencies = materialize(self.postings.groupBy("term").count())
        by_rarity = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        return (
            words.join(broadcast_if_small(frequencies), "term", "left")
            .withColumn("rank", F.row_number().over(by_rarity))
            .filter(F.col("rank") <= PROBED_TERMS)
        )

    def _possible_starts(self, probes: DataFrame, slop: int) -> DataFrame:
        """``doc_id, phrase_id, start`` wherever the posting lists of all of a phrase's probes agree on a start."""
        rare = materialize(self._only(probes, "term"))
        listed = probes.groupBy("phrase_id").agg(
            F.sort_array(F.collect_list(F.struct("rank", "term", "offset"))).alias(
                "probes"
            )
        )
        rarest = F.col("probes")[0]
        starts = rare.join(
            broadcast_if_small(listed.withColumn("term", rarest.term)), "term"
        )
        starts = starts.withColumn("start", F.col("position") - rarest.offset)
        for rank in range(1, PROBED_TERMS):
            probe = F.coalesce(F.get("probes", rank), rarest)
            expected = starts.withColumns(
                {"term": probe.term, "position": F.col("start") + probe.offset}
            )
            starts = expected.join(
                _expand_positions(rare, slop), _POSTING_COLUMNS, "left_semi"
            )
        return starts.select(_MATCH_KEYS)

    def _words_in_place(
        self, starts: DataFrame, words: DataFrame, slop: int
    ) -> DataFrame:
        """For each start, how many of the phrase's words stand near and exactly where they should, and their extent."""
        expected = starts.join(broadcast_if_small(words), "phrase_id").withColumn(
            "position", F.expr("start + offset")
        )
        return (
            _expand_positions(expected, slop)
            .join(self._only(starts, "doc_id"), _POSTING_COLUMNS)
            .groupBy(_MATCH_KEYS)
            .agg(
                F.struct(
                    F.min("position").alias("start"),
                    (F.max("position") + 1).alias("stop"),
                ).alias("extent"),
                F.count_distinct("offset").alias("n_near"),
                F.count_if(F.col("shift") == 0).alias("n_exact"),
            )
            .select("doc_id", "phrase_id", "extent.*", "n_near", "n_exact")
        )


def _expand_positions(places: DataFrame, slop: int) -> DataFrame:
    """Each row once for every ``shift`` of its position by up to ``slop``."""
    shifts = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
    return places.withColumn("shift", shifts).withColumn(
        "position", F.col("position") + F.col("shift")
    )
