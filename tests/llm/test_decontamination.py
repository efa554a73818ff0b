import random

import pytest

from crosstally.llm.decontamination import (
    extract_benchmark_phrases,
    detect_contamination,
)
from crosstally.llm.positional_index import PositionalIndex
from tests.llm import brute_force
from tests.llm.making import (
    as_corpus,
    collect_by_id,
    make_documents,
    replace_random_words,
    make_edge_case_rows,
    make_text,
    table,
)


def make_benchmark(spark, items):
    return table(spark, items, item_id="int64", text="string")


def test_matches_brute_force(spark):
    rng, question = random.Random(0), make_text(1, 40)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, "Short, item!"),
        (3, "ha " * 14),
        (4, None),
        (5, "?"),
    ]
    items += [
        (None, "no id here"),
        *((20 + i, " ".join(rng.choices("ab", k=15))) for i in range(30)),
    ]
    prefix = " ".join(question.split()[:13])
    texts = [
        question.replace(" ", ",\n").replace("k", "K"),
        replace_random_words(question, 1, 1),
        prefix.rpartition(" ")[0],
    ]
    texts += [
        f"{prefix} {make_text(2, 247)}",
        f"{make_text(2, 248)} {prefix}",
        "a SHORT item",
        "ha " * 500,
        "No id here.",
    ]
    rows = (
        list(enumerate(texts + [" ".join(rng.choices("ab", k=100)) for _ in range(20)]))
        + make_edge_case_rows()
    )

    corpus = as_corpus(rows)
    result = collect_by_id(
        detect_contamination(make_documents(spark, rows), make_benchmark(spark, items))
    )
    assert {
        i: (row.n_hit, row.item_ids) for i, row in result.items()
    } == brute_force.find_benchmark_hits(corpus, items)
    assert all(
        row.n_words == len(brute_force.tokenize(corpus[i])) for i, row in result.items()
    )
    assert [result[i].contaminated for i in (0, 2, 3, 4, 10_000)] == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_proximity_search_matches_within_slop(spark):
    texts = [
        "x red green blue gold",
        "red green x blue gold",
        "red blue green gold",
        "red x x x green blue gold",
    ]
    index = PositionalIndex.build(make_documents(spark, list(enumerate(texts))))
    phrases = extract_benchmark_phrases(
        make_benchmark(spark, [(1, "red green blue gold")])
    )
    matches = (
        index.search(phrases, slop=1)
        .select("doc_id", "start", "stop", "exact")
        .collect()
    )
    assert sorted(matches) == [(0, 1, 5, True), (1, 0, 5, False), (2, 0, 4, False)]


def test_persisted_full_index_supports_arbitrary_queries(spark, tmp_path):
    rows = [(1, "One, two; THREE two three"), (2, None), (3, "three two")]
    PositionalIndex.build(make_documents(spark, rows)).postings.write.parquet(
        path := str(tmp_path / "index")
    )
    index = PositionalIndex(spark.read.parquet(path))
    assert sorted(index.lengths().collect()) == [(1, 5), (2, 0), (3, 2)]
    matches = index.search(
        extract_benchmark_phrases(
            make_benchmark(spark, [(7, "two three"), (8, "one"), (9, "two four")])
        )
    )
    assert sorted(matches.select("doc_id", "start", "stop", "item_ids").collect()) == [
        (1, 0, 1, [8]),
        (1, 1, 3, [7]),
        (1, 3, 5, [7]),
    ]


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    result = detect_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert result.collect() == [(1, 2, 0, [], False)] * len(rows)
