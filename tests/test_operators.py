"""Test generic operators against brute-force results, with thresholds low enough to trigger skew handling."""

from collections import Counter, defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from crosstally.operators.expand import explode_range
from crosstally.operators.joins import join_null_safe
from crosstally.operators.ordered import (
    dense_rank_descending,
    link_versions,
    with_median_and_mad,
    with_running_total,
)
from crosstally.operators.pairs import (
    join_with_pair_counts,
    salted_join,
    compute_pairwise_differences,
)
from crosstally.operators.quantiles import estimate_weighted_quantiles
from crosstally.operators.sampling import sample_per_group
from tests.making import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows(
    seed: int, count: int, keys: tuple[int, ...] = (0, 0, 0, 0, 0, 1, 1, 2, 3)
) -> list[tuple[int, float]]:
    rng = Random(seed)
    return [(rng.choice(keys), rng.randint(-9, 9) / 4) for _ in range(count)] + [
        (7, 1.0)
    ]


LEFT = make_skewed_rows(1, 90)
RIGHT = make_skewed_rows(2, 40, keys=(0, 0, 2, 3, 4))
EXPECTED_JOIN_ROWS = sorted(
    (key, a, b) for key, a in LEFT for right_key, b in RIGHT if key == right_key
)


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(spark, "key long", [(None,), (1,), (2,)])
    right_df = create_df(spark, "key long, n long", [(None, 5), (1, 6)])
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["key"], "left")) == [
        (None, 5),
        (1, 6),
        (2, None),
    ]


@pytest.mark.parametrize("fan_out", [4, 1000])
def test_salted_join_and_pair_counts_include_each_match_once(spark, fan_out):
    left_df = create_df(spark, "key long, a double", LEFT)
    right_df = create_df(spark, "key long, b double", RIGHT)
    assert (
        collect_sorted_rows(salted_join(left_df, right_df, ["key"], fan_out))
        == EXPECTED_JOIN_ROWS
    )
    counts_df = (
        join_with_pair_counts(left_df, right_df, ["key"], fan_out)
        .groupBy("key", "a", "b")
        .sum("pairs")
    )
    assert {row[:3]: row[3] for row in collect_sorted_rows(counts_df)} == Counter(
        EXPECTED_JOIN_ROWS
    )


@pytest.mark.parametrize("fan_out", [4, 1000])
def test_pairwise_difference_sums_match_brute_force(spark, fan_out):
    left_df, right_df = (
        create_df(spark, "key long, value double", rows) for rows in (LEFT, RIGHT)
    )
    diffs_by_key = defaultdict(list)
    for key, a, b in EXPECTED_JOIN_ROWS:
        diffs_by_key[key].append(a - b)
    sums_df = (
        compute_pairwise_differences(left_df, right_df, ["key"], fan_out)
        .groupBy("key")
        .sum("gap", "absolute_gap")
    )
    assert collect_sorted_rows(sums_df) == [
        (key, sum(diffs), sum(map(abs, diffs))) for key, diffs in diffs_by_key.items()
    ]


def test_dense_rank_spans_partitions(spark):
    values = [value for _, value in make_skewed_rows(3, 200)] + [
        None,
        None,
        -0.0,
        1e300,
    ]
    expected_order = [
        *sorted({value for value in values if value is not None}, reverse=True),
        None,
    ]
    ranked_df = dense_rank_descending(
        create_df(spark, "id long, value double", enumerate(values)), "value", "rank"
    )
    assert collect_sorted_rows(ranked_df, "id", "rank") == [
        (row_id, expected_order.index(value) + 1) for row_id, value in enumerate(values)
    ]


@pytest.mark.parametrize("rows_per_task", [12, 1000])
def test_tied_rows_share_running_total(spark, rows_per_task):
    rows = [
        (key, index % 5, value if index % 5 else None)
        for index, (key, value) in enumerate(LEFT)
    ]
    expected = []
    for key, step, _ in sorted(rows, key=lambda row: row[:2]):
        window_values = [
            row[2]
            for row in rows
            if row[0] == key and row[1] <= step and row[2] is not None
        ]
        expected.append((key, step, sum(window_values) if window_values else None))
    df = create_df(spark, "key long, step long, value double", rows)
    totals_df = with_running_total(df, ["key"], "step", "value", rows_per_task)
    assert collect_sorted_rows(totals_df, "key", "step", "running_total") == expected


@pytest.mark.parametrize("rows_per_task", [12, 1000])
def test_median_and_mad_honour_weights(spark, rows_per_task):
    rows = [(key, value, 1 + index % 3) for index, (key, value) in enumerate(LEFT)]
    rows += [(8, float(n), 1) for n in range(14)]
    expected = []
    for key, value, _ in rows:
        group = [
            x for row_key, x, weight in rows if row_key == key for _ in range(weight)
        ]
        expected.append(
            (
                key,
                value,
                len(group),
                median(group),
                median(abs(x - median(group)) for x in group),
            )
        )
    df = create_df(spark, "key long, value double, weight long", rows)
    stats_df = with_median_and_mad(df, ["key"], "value", "weight", rows_per_task)
    assert collect_sorted_rows(
        stats_df, "key", "value", "n", "median", "mad"
    ) == sorted(expected)


@pytest.mark.parametrize("rows_per_task", [12, 1000])
def test_versions_are_linked_across_partitions(spark, rows_per_task):
    rows = [(key, time, value or None) for time, (key, value) in enumerate(LEFT)]
    expected = []
    for key in sorted({row[0] for row in rows}):
        history = [
            None,
            *({"value": value} for row_key, _, value in rows if row_key == key),
            None,
        ]
        expected += [
            (key, version, history[version - 1], history[version + 1])
            for version in range(1, len(history) - 1)
        ]
    df = create_df(spark, "key long, time long, value double", rows)
    linked_df = link_versions(df, ["key"], ["time"], ["value"], rows_per_task)
    assert (
        collect_sorted_rows(linked_df, "key", "version", "previous", "next") == expected
    )


def test_weighted_quantiles_are_within_one_percent(spark):
    rng = Random(4)
    rows = [(0, rng.gauss(0, 1), rng.choice([1, 1, 2, 7, 1000])) for _ in range(20_000)]
    rows += [(1, 5.0, 3), (2, 1.0, 1), (2, 2.0, 2**40), (2, 3.0, 1)]
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.95}
    df = create_df(spark, "key long, value double, weight long", rows).repartition(5)
    result = collect_sorted_rows(
        estimate_weighted_quantiles(df, ["key"], "value", "weight", probabilities)
    )
    assert len(result) == 3
    for key, n, *quantiles in result:
        group = [(value, weight) for row_key, value, weight in rows if row_key == key]
        assert n == sum(weight for _, weight in group)
        for probability, estimate in zip(
            probabilities.values(), quantiles, strict=True
        ):
            assert estimate in dict(group)
            assert (
                sum(weight for value, weight in group if value < estimate)
                <= (probability + 0.01) * n
            )
            assert (
                sum(weight for value, weight in group if value <= estimate)
                >= (probability - 0.01) * n
            )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    population = ["copy"] * 6 + ["twin"] * 2 + ["single", None]
    df = create_df(
        spark,
        "group long, name string",
        [(group, name) for group in range(3000) for name in population],
    )
    sampled_rows = collect_sorted_rows(
        sample_per_group(df, "group", 3, seed=1), "group", "draw", "population", "name"
    )
    assert [row[:3] for row in sampled_rows] == [
        (group, draw, 10) for group in range(3000) for draw in (1, 2, 3)
    ]
    for name, count in Counter(row[3] for row in sampled_rows).items():
        assert count / len(sampled_rows) == pytest.approx(
            population.count(name) / 10, abs=0.015
        )
    assert all(
        count <= population.count(name)
        for (_, name), count in Counter(
            (row[0], row[3]) for row in sampled_rows
        ).items()
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    def collect_sample(rows, seed):
        return collect_sorted_rows(
            sample_per_group(
                create_df(spark, "group long, value double", rows), "group", 5, seed
            )
        )

    baseline = collect_sample(LEFT, 1)
    assert baseline == collect_sample(LEFT[::-1], 1) != collect_sample(LEFT, 2)
    assert baseline[-1] == (7, 1.0, 1, 1)


def test_large_range_is_fully_exploded(spark):
    exploded_df = explode_range(spark.range(1), F.lit(-5), F.lit(140_000), "n")
    assert collect_sorted_rows(
        exploded_df.agg(F.count("*"), F.count_distinct("n"), F.min("n"))
    ) == [(140_006, 140_006, -5)]
