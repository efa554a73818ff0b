"""Tests for the dataset comparison models, using worked examples."""

import pytest

from crosstally.functions.measures import rounded_ratio
from crosstally.models import core, jobs
from crosstally.reports.comparison import find_top_positive_differences
from crosstally.storage.warehouse import Layer
from tests.making import create_df, collect_sorted_rows, write_tables

DIMENSIONS = {
    "cw_items": [("Energy", "E", 1)],
    "fao_items": [(6821, "Energy", "E", 1)],
    "countries": [(1, "AAA")],
}


def write_energy_tables(data_dir, cw_values, fao_values):
    cw_data = [(1, "AAA", "Energy", "Mt", year, value) for year, value in cw_values]
    return write_tables(
        data_dir,
        cw_data=cw_data,
        fao_data=[(1, 6821, y, "kt", v) for y, v in fao_values],
        **DIMENSIONS
    )


def test_yearly_comparison_skips_missing_years_and_is_published(
    spark, data_dir, warehouse
):
    write_energy_tables(
        data_dir,
        [(2016, 10), (2017, 12), (2018, 5), (2019, 11)],
        [(2016, 8000), (2017, 12000), (2019, 0)],
    )
    jobs.datasets_comparison(spark, data_dir, warehouse)
    assert collect_sorted_rows(
        spark.table(warehouse.catalog_name(Layer.CORE, "datasets_comparison"))
    ) == [
        ("AAA", 2016, 10, 8, 2, 0.25, 2, 13 / 3, None, None),
        ("AAA", 2017, 12, 12, 0, 0, 2, 13 / 3, 2, 4),
        ("AAA", 2019, 11, 0, 11, None, 13, 13 / 3, -1, -12),
    ]
    assert collect_sorted_rows(jobs.datasets_comparison_overview(spark, data_dir)) == [
        ("AAA", 13, 13 / 3, 0.125, 1)
    ]


def test_duplicate_join_keys_fan_out_and_share_running_total(spark, data_dir):
    write_energy_tables(
        data_dir,
        [(2019, 2), (2019, 3), (2020, 5)],
        [(2019, 1000), (2019, None), (2020, 1000)],
    )
    granular_rows = collect_sorted_rows(
        jobs.datasets_comparison_granular(spark, data_dir),
        "year",
        "values_difference",
        "running_total",
    )
    assert granular_rows == [
        (2019, None, 3),
        (2019, None, 3),
        (2019, 1, 3),
        (2019, 2, 3),
        (2020, 4, 7),
    ]
    yearly_df = jobs.stg_datasets_comparison_aggregated(spark, data_dir)
    assert collect_sorted_rows(yearly_df) == [("AAA", 2019, 10, 2), ("AAA", 2020, 5, 1)]


def test_equal_means_share_a_rank_despite_floating_point_noise(spark):
    ratios = {"B": [0.1, 0.2], "A": [0.15], "C": [0.1, 0.2, -0.3], "D": [None]}
    rows = [(country, 1.0, ratio) for country in ratios for ratio in ratios[country]]
    comparison_df = create_df(
        spark,
        "country_code string, values_difference double, relative_difference double",
        rows,
    )
    ranks = collect_sorted_rows(
        core.build_overview(comparison_df),
        "country_code",
        "rank_by_relative_difference",
    )
    assert ranks == [("A", 1), ("B", 1), ("C", 2), ("D", 3)]
    assert collect_sorted_rows(
        find_top_positive_differences(comparison_df, 5), "place", "country_code"
    ) == [(1, "A"), (2, "B")]


@pytest.mark.parametrize(
    ("dividend", "divisor", "expected"),
    [
        (1.0, 32.0, "0.0313"),
        (-1.0, 32.0, "-0.0313"),
        (1.00005 - 1, 1.0, "0.0001"),
        (6369.0, 32.0, "199.0313"),
        (-1e-9, 1.0, "0.0"),
        (1e300, 1.0, "1e+300"),
        (1.0, 0.0, "None"),
    ],
)
def test_rounded_ratio_rounds_half_away_from_zero(spark, dividend, divisor, expected):
    df = create_df(spark, "a double, b double", [(dividend, divisor)])
    assert str(df.select(rounded_ratio("a", "b")).first()[0]) == expected
