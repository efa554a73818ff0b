import random
from collections import Counter

import pytest

from crosstally.llm.license_scan import find_notices
from tests.llm import brute_force
from tests.llm.making import (
    as_corpus,
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    table,
)

# Synthetic 20-word license notice.
NOTICE = "you may copy and share this little text as long as the name of its maker stays on every copy"


def scan_notices(spark, rows, templates):
    return find_notices(
        make_documents(spark, rows),
        table(spark, templates, label="string", text="string"),
    )


def notices(spark, rows, templates):
    return (
        scan_notices(spark, rows, templates)
        .selectExpr("doc_id", "inline(notices)")
        .collect()
    )


def test_exact_match_positions_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "all",
        "Rights",
        "reserved.",
        "la",
        "la\nla",
        "é",
        "ccÉ",
    ]
    rows = (
        [(i, " ".join(rng.choices(fragments, k=i))) for i in range(150)]
        + make_edge_case_rows()
        + [(200, "cc by " * 5000)]
    )
    templates = [
        ("cc", "cc by"),
        ("reserved", "All rights reserved"),
        ("song", "la la la la"),
    ]
    edge_case_templates = [
        templates[0],
        (None, "all"),
        ("nothing", None),
        ("blank", "..."),
    ]
    expected = Counter(
        (doc_id, label, start)
        for doc_id, text in as_corpus(rows).items()
        for label, phrase in (
            (label, tuple(brute_force.tokenize(text))) for label, text in templates
        )
        for start, window in enumerate(
            brute_force.sliding_windows(brute_force.tokenize(text), len(phrase))
        )
        if window == phrase
    )
    spans = notices(spark, rows, templates + edge_case_templates)
    assert (
        Counter(
            (span.doc_id, span.label, start)
            for span in spans
            for start in span.exact_starts
        )
        == expected
    )


def test_merges_only_nearby_alignment_diagonals(spark):
    texts = [
        "Note: " + NOTICE.upper(),
        NOTICE.replace("text as", "text very freely as"),
        NOTICE.replace("little ", ""),
        NOTICE.replace("text as", "text " + "filler " * 30 + "as"),
        " ".join(reversed(NOTICE.split())),
    ]
    spans = notices(spark, list(enumerate(texts)), [("share", NOTICE)])
    assert sorted(
        (span.doc_id, span.start, span.stop, span.score, span.exact_starts)
        for span in spans
    ) == [
        (0, 1, 21, 1.0, [1]),
        (1, 0, 22, 1.0, []),
        (2, 0, 19, 0.95, []),
    ]


def test_returns_one_row_per_document_with_word_count(spark):
    rows = [
        (1, NOTICE),
        (2, f"{NOTICE} or {NOTICE}"),
        (3, "you may"),
        *make_edge_case_rows(),
    ]
    result = collect_by_id(scan_notices(spark, rows, [("share", NOTICE)]))
    assert {i: (row.n_words, len(row.notices)) for i, row in result.items()} == {
        i: (len(brute_force.tokenize(text)), text.count(NOTICE))
        for i, text in as_corpus(rows).items()
    }


@pytest.mark.parametrize(
    "rows, templates", [([], [("share", NOTICE)]), ([(1, NOTICE)], [])]
)
def test_empty_tables(spark, rows, templates):
    assert scan_notices(spark, rows, templates).collect() == [(1, 20, [])] * len(rows)
