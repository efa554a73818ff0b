import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from crosstally.llm.quality_rules import max_allowed_errors, apply_rules
from tests.llm import brute_force
from tests.llm.making import (
    as_corpus,
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    make_text,
    make_repetitive_rows,
    table,
)


def get_rule_results(spark, rows, labels):
    return collect_by_id(
        apply_rules(
            make_documents(spark, rows),
            table(spark, labels, doc_id="int64", good="bool"),
        )
    )


def make_text_with_symbols(doc_id: int, n_symbols: int) -> str:
    """Return a synthetic text with `n_symbols` hash signs appended as noise."""
    return make_text(doc_id, 40) + " " + "#" * n_symbols


def test_counts_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    phrase = make_text(1, 9)
    at_limit, over_limit = (
        f"{phrase} {make_text(2, n_filler_words)} {phrase}"
        for n_filler_words in (42, 41)
    )
    texts = [
        "a\n\na\n \n \na \na\r\n<b>&",
        at_limit,
        over_limit,
        make_text(3, 19),
        make_text(3, 20),
        "x " * 8,
        "x " * 9,
    ]
    rows = list(enumerate(texts, 6000)) + make_repetitive_rows() + make_edge_case_rows()
    result = get_rule_results(spark, rows, [])
    assert {i: row[1:6] for i, row in result.items()} == {
        i: brute_force.rule_counts(text) for i, text in as_corpus(rows).items()
    }
    assert [result[i].base_failed for i in range(6001, 6005)] == [
        False,
        True,
        True,
        False,
    ]
    assert all(row.kept != row.base_failed for row in result.values())


def test_max_allowed_errors_matches_exact_binomial_bound(spark):
    def compute_exact_bound(trials: int) -> int:
        errors, pmf = -1, Fraction(19, 20) ** trials
        cdf = pmf
        while cdf <= Fraction(1, 80):
            errors += 1
            pmf *= Fraction(trials - errors, 19 * (errors + 1))
            cdf += pmf
        return errors

    sizes = [0, 1, 85, 86, 200, 1000]
    trials_df = table(spark, [(n,) for n in [*sizes, 1_000_000]], trials="int64")
    allowed_errors = dict(
        trials_df.select(
            "trials", max_allowed_errors(F.col("trials"), 0.05, 1 / 80)
        ).collect()
    )
    assert allowed_errors == {n: compute_exact_bound(n) for n in sizes} | {
        1_000_000: pytest.approx(49_511, abs=2)
    }


def test_per_stratum_thresholds_limit_false_rejections(spark):
    rng = random.Random(0)
    clean_docs = [(2 * i, 0, True) for i in range(400)]
    bad_docs = [(2 * i, rng.randrange(20, 300), False) for i in range(400, 3400)]
    # In the other stratum, 20% of the good documents have as many symbols as some bad ones.
    noisy_good_docs = [
        (2 * i + 1, rng.randrange(20, 120) if i % 5 == 0 else 0, True)
        for i in range(2600)
    ]
    rows = [
        (doc_id, make_text_with_symbols(doc_id, n_symbols))
        for doc_id, n_symbols, _ in clean_docs + bad_docs + noisy_good_docs
    ]
    labels = [
        (doc_id, is_good)
        for doc_id, _, is_good in clean_docs + bad_docs + noisy_good_docs[:600]
    ]
    result = get_rule_results(
        spark, rows, [*labels, labels[0], (4, None), (None, True)]
    )

    assert result[0].leniency == 0 < result[1].leniency < 1
    assert all(result[doc_id].kept for doc_id, _, _ in clean_docs)
    assert sum(result[doc_id].kept for doc_id, _, _ in bad_docs) < 0.05 * len(bad_docs)
    assert (
        0
        < sum(not result[doc_id].kept for doc_id, _, _ in noisy_good_docs[600:])
        <= 0.05 * 2000
    )


def test_insufficient_labels_fall_back_to_max_leniency(spark):
    rows = [(i, make_text_with_symbols(i, 200 * (i < 20))) for i in range(60)]
    result = get_rule_results(spark, rows, [(i, i >= 20) for i, _ in rows])
    assert all(row.kept and row.leniency == 1 for row in result.values())


def test_empty_table(spark):
    assert get_rule_results(spark, [], [(1, True)]) == {}
