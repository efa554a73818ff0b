"""Test jobs that have no exact reference SQL against brute-force results, error bounds or held-out data."""

from collections import defaultdict
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.analysis import nesting
from crosstally.operators.kmeans import kmeans
from crosstally.reports.archive import estimate_item_coverage
from crosstally.reports.jobs import item_coverage_estimate
from tests.comparing import assert_same_rows, run_statement
from tests.making import create_df, make_export_row, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_reference_balance(folder: str) -> pa.Table:
    values_by_area_year = defaultdict(lambda: defaultdict(float))
    items = {}
    for row in run_statement("fao_figures", folder).to_pylist():
        items[row["item_code"]] = row
        if row["value"] is not None:
            values_by_area_year[row["area_code"], row["year"]][row["item_code"]] += row[
                "value"
            ]

    result = []
    for (area, year), initial in values_by_area_year.items():
        categories = defaultdict(lambda: defaultdict(list))
        for hierarchy in ("ipcc", "fao"):
            for item in initial:
                code = items[item][f"{hierarchy}_category_code"]
                level = items[item][f"{hierarchy}_category_level"]
                categories[hierarchy, code][level].append(item)
        balanced = dict(initial)
        for (_, code), levels in list(categories.items()) * 10:
            total_weight = sum(abs(initial[part]) for part in levels[2])
            if code is not None and levels[1] and total_weight:
                residual = sum(initial[total] for total in levels[1]) - sum(
                    balanced[part] for part in levels[2]
                )
                balanced |= {
                    part: balanced[part] + residual * abs(initial[part]) / total_weight
                    for part in levels[2]
                }
        parts = {part for levels in categories.values() for part in levels[2]}
        result += [(area, year, part, initial[part], balanced[part]) for part in parts]
    columns = ["area_code", "year", "item_code", "start_value", "balanced_value"]
    return pa.table(list(zip(*result, strict=True)), columns)


def test_coverage_estimate_is_exact_at_low_cardinality(spark, folder):
    assert_same_rows(
        item_coverage_estimate(spark, folder),
        run_statement("item_coverage_exact", folder),
    )


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    constants = {name: F.lit(value) for name, value in make_export_row(1, 1.0).items()}
    lines_df = spark.range(300_000).withColumns(
        constants | {"area_code": F.expr("id div 3"), "year": F.col("id") % 3}
    )
    baseline, with_duplicates = (
        estimate_item_coverage(df).first()
        for df in (lines_df, lines_df.union(lines_df).repartition(5))
    )
    assert (baseline.areas, baseline.area_years) == pytest.approx(
        (100_000, 300_000), rel=0.03
    )
    assert with_duplicates[1:] == (600_000, baseline.areas, baseline.area_years)


def write_grand_totals(folder, **countries):
    rows = [
        (1, name, codes.CW_GRAND_TOTAL, "Mt", *point)
        for name, points in countries.items()
        for point in points
    ]
    return write_tables(folder, cw_data=rows)


def assert_converged(result: pd.DataFrame, n_clusters: int) -> None:
    shares = result.filter(like="share_")
    centroids = shares.groupby(result.cluster).mean()
    assert list(centroids.index) == list(range(n_clusters))
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.cluster], atol=1e-9
    )
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99


@pytest.mark.parametrize(
    ("shares", "clusters"),
    [
        ([0.5], 1),
        ([0.2, 0.2, 0.9], 2),
        ([0.51, 0.511, 0.512, 0.513, 0.52, 0.52], 4),
        ([0.3] * 2000 + [0.31, 0.32], 3),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(spark, shares, clusters):
    points_df = create_df(
        spark,
        "share_a double, share_b double",
        [(share, 1 - share) for share in shares],
    )
    assert_converged(kmeans(points_df, points_df.columns, 4).toPandas(), clusters)


def test_clusters_are_independent_of_input_partitioning(spark):
    rows = [
        tuple(point) for point in np.random.default_rng(1).dirichlet([1, 1, 1], 300)
    ]
    points_df = create_df(spark, "a double, b double, c double", rows)
    assert_same_rows(
        kmeans(points_df.repartition(5), points_df.columns, 4),
        kmeans(points_df.coalesce(1), points_df.columns, 4),
    )


def test_cyclic_sums_are_dropped_and_hierarchies_are_not_mixed(spark):
    candidate_sums = [
        (10, [1, 2], 9),
        (10, [1], 8),
        (1, [10], 8),
        (11, [3, 4], 7),
        (20, [10, 3], 6),
        (30, [20, 4, 5], 5),
    ]
    equal_item_sums = [(7, [8], 5), (8, [7], 5), (40, [7, 8], 5)]
    sums_df = nesting.select_consistent_sums(
        create_df(
            spark,
            "total long, parts array<long>, matches long",
            candidate_sums + equal_item_sums,
        )
    )
    expected = {
        10: [1, 2],
        11: [3, 4],
        20: [1, 2, 3],
        30: [5, 10, 11],
        8: [7],
        40: [7, 8],
    }
    assert dict(nesting.nest_sums(sums_df).collect()) == expected
