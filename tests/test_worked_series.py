"""Test time series reports and analyses against hand-calculated results for synthetic data."""

from math import log, sqrt

import pytest

from crosstally.quality.jobs import series_spikes, source_freshness
from crosstally.reports.jobs import key_items, reported_progress
from tests.making import day, collect_sorted_rows, write_tables

TABLES = {
    "countries": [(1, "AAA"), (2, "BBB")],
    "cw_items": [("Farming", "A", 1), ("Energy", "E", 1)],
    "fao_items": [(1, "Farming", "A", 1), (2, "Energy", "E", 1)],
    "cw_data": [
        *(
            (1, "AAA", "Farming", "Mt", *observation)
            for observation in {2014: 2.0, 2015: 8.0, 2017: 1.0, 2018: 40.0}.items()
        ),
        (2, "AAA", "Energy", "Mt", 2018, 1.0),
        (3, "BBB", "Farming", "Mt", 2018, 1.0),
    ],
    "fao_data": [
        *(
            (1, 1, year, "kt", value)
            for year, value in {2014: 1000.0, 2015: 2000.0, 2018: 5000.0}.items()
        ),
        (1, 2, 2018, "kt", 5000.0),
        (2, 1, 2018, "kt", 2000.0),
    ],
}


def test_series_spikes_flags_spikes_and_dips_but_not_step_changes(spark, data_dir):
    observations = [
        *enumerate([5.0, -5000.0, 0.0, None, 6.0, 0.5, 7.0, 700.0, 700.0, 1.0], 2000),
        (2001, 5.0),
    ]
    write_tables(
        data_dir, fao_data=[(1, 2, year, "kt", value) for year, value in observations]
    )
    assert collect_sorted_rows(series_spikes(spark, data_dir)) == [
        ("fao_data", "1/2", 2001, 5.0, -5000.0, 6.0, "spike"),
        ("fao_data", "1/2", 2005, 6.0, 0.5, 7.0, "dip"),
    ]


def test_progress_and_freshness_ignore_years_with_null_values(spark, data_dir):
    cw_rows = [
        (1, "AAA", "Farming", "Mt", year, value, day(value))
        for year, value in {2000: 2, 2010: 3, 2020: 1}.items()
    ]
    fao_rows = [
        (1, 1, 2000, "kt", 4000.0),
        (1, 1, 2010, "kt", 3500.0),
        (1, 1, 2020, "kt", None),
        (2, 1, 2018, "kt", 1.0),
    ]
    write_tables(data_dir, **TABLES | {"cw_data": cw_rows, "fao_data": fao_rows})
    assert collect_sorted_rows(reported_progress(spark, data_dir)) == [
        ("AAA", 2000, 2010, 1.0, -0.5, "fao_only")
    ]
    assert collect_sorted_rows(source_freshness(spark, data_dir)) == [
        ("cw", "AAA", 2020, day(3), 0),
        ("fao", "AAA", 2010, None, 8),
        ("fao", "BBB", 2018, None, 0),
    ]


def test_key_items_stops_at_coverage_threshold_and_includes_carbon_sinks(
    spark, data_dir
):
    fao_rows = [
        (1, item, 2020, "kt", value)
        for item, value in {1: 30.0, 2: -50.0, 3: 10.0, 4: 10.0}.items()
    ]
    items = [(item, None, "A", 2) for item in range(1, 5)]
    write_tables(
        data_dir,
        countries=[(1, "AAA")],
        fao_items=items,
        fao_data=[*fao_rows, (1, 4, 2019, "kt", 900.0)],
    )
    result_df = key_items(spark, data_dir, coverage=0.8)
    assert collect_sorted_rows(result_df, "place", "item_code", "share") == [
        (1, 2, 0.5),
        (2, 1, 0.3),
    ]
