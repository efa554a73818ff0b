"""Heuristic quality rules with cutoffs calibrated to bound the false rejection rate.

Labelled documents are split by text hash into tuning and holdout sets. The tuning set selects a cutoff for each rule.
In each stratum, increasingly strict versions of these cutoffs are then checked on the holdout set with the exact
binomial test, stopping at the first failure. Fixed-sequence testing preserves the significance level across steps, and
a Bonferroni correction splits it across strata. Only built-in functions are used, and no text is shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.llm.corpus import broadcast_if_small, deduplicate_by_doc_id
from crosstally.llm.expressions import (
    WORD_PATTERN,
    covered_length,
    indices,
    let,
    drop_first,
    words,
)
from crosstally.storage.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Each rule caps a ratio between 0 and 1, given as (numerator, denominator) columns.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
CUTOFF_STEPS = 1000
LENIENCY_STEPS = 100
# During tuning, the number of bad documents a rule must reject to offset one rejected good document.
FALSE_REJECTION_COST = 5


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the :func:`measure` columns plus ``leniency, failed_rules, kept`` for every document.

    ``labels`` has ``doc_id`` and a boolean ``good``. With probability ``confidence``, jointly across strata, the tuned
    rules reject at most a fraction ``risk`` of the good documents that pass the base rules. ``leniency`` is how far
    the stratum's cutoffs were relaxed from the tuned values (0) towards accepting everything (1). It is 1 where the
    holdout set is too small to certify any cutoff, so without labels only the base rules reject documents.

    A ratio equal to its cutoff passes. Null is its own stratum. Null labels are ignored, a document with conflicting
    labels counts as bad, and labelled duplicates of a text count once. Null and empty texts fail the base rules.
    See :mod:`crosstally.llm.corpus` for input edge cases.
    """
    metrics = materialize(measure(docs, stratum))
    labelled = materialize(
        metrics.filter(~F.col("base_failed"))
        .join(
            labels.select("doc_id", "good").filter(F.col("good").isNotNull()), "doc_id"
        )
        .groupBy(*(name for name in metrics.columns if name != "doc_id"))
        .agg(F.bool_and("good").alias("good"))
    )
    is_holdout = F.pmod("text_hash", F.lit(2)) == 1
    min_steps = {
        rule: _min_passing_step(rule, cutoff)
        for rule, cutoff in _tune_cutoffs(labelled.filter(~is_holdout)).items()
    }
    holdout = labelled.filter(is_holdout & F.col("good")).select(
        "stratum", F.greatest(F.lit(0), *min_steps.values()).alias("step")
    )
    calibrated_steps = materialize(
        _calibrate_leniency(holdout, risk, confidence)
    ).withColumnRenamed("stratum", "tested_stratum")

    step = F.coalesce("step", F.lit(LENIENCY_STEPS))
    failed_rules = F.array_compact(
        F.array(
            *(F.when(min_step > step, rule) for rule, min_step in min_steps.items())
        )
    )
    return (
        metrics.join(
            broadcast_if_small(calibrated_steps),
            F.col("stratum").eqNullSafe(F.col("tested_stratum")),
            "left",
        )
        .withColumns({"leniency": step / LENIENCY_STEPS, "failed_rules": failed_rules})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("tested_stratum", "step", "text_hash")
    )


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the counts used by the rules and flag documents that fail the fixed base rules.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    any window of :data:`REPEAT_WINDOW` consecutive words that occurs more than once in the text.
    """
    texts = deduplicate_by_doc_id(
        docs.select("doc_id", "text", docs[stratum].alias("stratum"))
    )
    text, n_words = F.col("text"), F.col("n_words")
    tokenized = texts.withColumn("text", F.coalesce(text, F.lit(""))).withColumns(
        {
            "words": words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
    }
    return tokenized.select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        "stratum",
        F.xxhash64(text).alias("text_hash"),
    ).withColumn(
        "base_failed",
        (n_words < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
    )


def max_allowed_errors(trials: Column, risk: float, alpha: float) -> Column:
    """Return the maximum error count in ``trials`` that certifies an error rate below ``risk``, or -1 if none does.

    This is the largest ``k`` with ``P(Binomial(trials, risk) <= k) <= alpha``. Terms are summed in log space because
    the first ones underflow a double when there are many trials.
    """

    def make_state(log_term: Column, log_sum: Column, max_errors: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            log_sum.alias("log_sum"),
            max_errors.cast("long").alias("allowed"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_next = (
            acc.log_term + F.log((trials - k) / (k + 1)) + math.log(risk / (1 - risk))
        )
        max_errors = F.when(acc.log_sum <= math.log(alpha), k).otherwise(acc.allowed)
        return make_state(
            log_next, acc.log_sum + F.log1p(F.exp(log_next - acc.log_sum)), max_errors
        )

    log_first = trials * F.log1p(F.lit(-risk))
    return F.aggregate(
        indices(F.ceil(trials * risk)),
        make_state(log_first, log_first, F.lit(-1)),
        add_term,
    ).allowed


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in duplicate windows, found by sorting. Most texts have unique window hashes and skip the sort."""

    def build_window(start: Column) -> Column:
        text = F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )
        span = F.struct(start.alias("start"), (start + REPEAT_WINDOW).alias("stop"))
        return F.struct(text.alias("text"), span.alias("span"))

    def find_duplicate_spans(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.text == F.get(sorted_windows, i - 1).text) | (
                window.text == F.get(sorted_windows, i + 1).text
            )

        return F.filter(sorted_windows, is_duplicate).span

    windows = F.transform(indices(F.size(tokens) - REPEAT_WINDOW + 1), build_window)
    all_distinct = F.size(F.array_distinct(_window_hashes(tokens))) == F.size(tokens)
    return F.when(all_distinct, 0).otherwise(
        covered_length(let(F.sort_array(windows), find_duplicate_spans))
    )


def _window_hashes(tokens: Column) -> Column:
    """Hash the window starting at each word by repeated doubling. Windows are truncated at the end of the text."""
    hashes, width = tokens, 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes = _hash_pairs(hashes, step)
        width = width + step
    return hashes


def _hash_pairs(values: Column, offset: int) -> Column:
    return let(
        values,
        lambda arr: F.zip_with(
            arr, drop_first(arr, offset), lambda left, right: F.xxhash64(left, right)
        ),
    )


def _rule_ratio(rule: str) -> Column:
    return F.coalesce(F.try_divide(*RULES[rule]), F.lit(0.0))


def _min_passing_step(rule: str, cutoff: float) -> Column:
    """Return the lowest leniency step at which a document passes the rule. Steps relax ``cutoff`` linearly to 1."""
    if cutoff >= 1:
        return F.lit(0)
    return F.least(
        F.ceil((_rule_ratio(rule) - cutoff) / (1 - cutoff) * LENIENCY_STEPS),
        F.lit(LENIENCY_STEPS),
    )


def _tune_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Return, per rule, the midpoint of the gap that best separates good from bad, or 1 if none has positive gain."""
    bins = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.ceil(_rule_ratio(rule) * CUTOFF_STEPS).alias("bin"),
        )
        for rule in RULES
    ]
    gain = F.when(F.col("good"), -FALSE_REJECTION_COST).otherwise(1)
    histogram = (
        labelled.select(F.inline(F.array(*bins)), "good")
        .groupBy("rule", "bin")
        .agg(F.sum(gain).alias("gain"))
    )
    higher_bins = (
        Window.partitionBy("rule")
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = histogram.select(
        "rule",
        F.sum("gain").over(higher_bins).alias("gain"),
        (
            (F.col("bin") + F.min("bin").over(higher_bins) - 1) / (2 * CUTOFF_STEPS)
        ).alias("cutoff"),
    )
    best_cutoffs = (
        candidates.filter("gain > 0")
        .groupBy("rule")
        .agg(F.max(F.struct("gain", "cutoff")).cutoff)
    )
    return dict.fromkeys(RULES, 1.0) | dict(best_cutoffs.collect())


def _calibrate_leniency(
    holdout: DataFrame, risk: float, confidence: float
) -> DataFrame:
    """Return the lowest ``step`` that passes the binomial test, for each ``stratum`` that has one."""
    histogram = holdout.groupBy("stratum", "step").count()
    alpha = (1 - confidence) / max(histogram.select("stratum").distinct().count(), 1)
    higher_steps = (
        Window.partitionBy("stratum")
        .orderBy(F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    errors_by_stratum = (
        histogram.withColumn(
            "errors", F.coalesce(F.sum("count").over(higher_steps), F.lit(0))
        )
        .groupBy("stratum")
        .agg(
            F.sum("count").alias("trials"),
            F.collect_list(F.struct("step", "errors")).alias("ladder"),
        )
    )
    passing_steps = let(
        max_allowed_errors(F.col("trials"), risk, alpha),
        lambda max_errors: F.filter(
            "ladder", lambda candidate: candidate.errors <= max_errors
        ).step,
    )
    return errors_by_stratum.select("stratum", F.array_min(passing_steps).alias("step"))
