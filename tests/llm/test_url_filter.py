from collections import Counter

import pytest
from pyspark.sql import functions as F

from crosstally.llm.policies import URL_RULES
from crosstally.llm.url_filter import apply_url_rules
from tests.llm.making import table


def count_url_verdicts(spark, pages, rules=URL_RULES, **options):
    pages = table(spark, pages, page_id="int64", url="string").withColumns(
        {"host": F.lit(1), "rule": F.lit(2)}
    )
    rules = table(spark, list(rules), host="string", path="string", verdict="string")
    return Counter(
        tuple(row) for row in apply_url_rules(pages, rules, **options).collect()
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "x" * 200_000
    deep_host = "a." * 5000 + "example.org"
    # All URLs are synthetic.
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", "block"),
        ("http://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        (
            f"http://{deep_host}{long_path}",
            deep_host,
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (0, cases[2]), (None, cases[1])]
    assert count_url_verdicts(
        spark, [(i, case[0]) for i, case in cases_with_ids]
    ) == Counter((i, *case[1:]) for i, case in cases_with_ids)


def test_ties_resolve_to_block_and_malformed_rules_are_tolerated(spark):
    rules = [
        ("a.org", "/", "allow"),
        ("org", "/xy", "block"),
        ("NET", None, "allow"),
        (None, "/", "allow"),
    ]
    pages = [(1, "http://a.org/xy"), (2, "http://b.net"), (3, "http://c.com/")]
    assert set(
        count_url_verdicts(spark, pages, [*rules, ("com", "/", None)], default="block")
    ) == {
        (1, "a.org", "/xy", "org/xy", "block"),
        (2, "b.net", "", "net", "allow"),
        (3, "c.com", "/", None, "block"),
    }


def test_full_digests_resolve_hash_prefix_collisions(spark):
    rules = [(f"h{i}.test", "/", "block") for i in range(0, 1000, 2)]
    result = count_url_verdicts(
        spark, [(i, f"http://h{i}.test/") for i in range(1000)], rules, prefix_bytes=1
    )
    assert {row[0] for row in result if row[-1] == "block"} == set(range(0, 1000, 2))


@pytest.mark.parametrize(
    "pages, rules", [([], URL_RULES), ([(1, "http://a.org/")], [])]
)
def test_empty_tables(spark, pages, rules):
    assert list(count_url_verdicts(spark, pages, rules)) == [
        (1, "a.org", "/", None, "allow")
    ] * len(pages)
