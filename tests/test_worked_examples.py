"""Test jobs against hand-calculated results for a small synthetic dataset."""

import pytest

from tests.making import (
    make_archive_rows,
    day,
    make_export_row,
    make_page,
    make_series,
    write_tables,
)
from tests.worked import assert_rows, submit_jobs

CW_VALUES = {
    "Energy": 10.0,
    "Power": 6.0,
    "Transport": 3.98,
    "Farming": 4.0,
    "Total including LUCF": 13.5,
}
FAO_VALUES = {
    1: 2000.0,
    2: 1500.0,
    3: 499.0,
    4: 8000.0,
    5: 1999.0,
    6819: 50.0,
    6825: 10050.0,
    6518: 2010.0,
}
SCOREBOARD = {
    "cw_ipcc_test_1": 0,
    "cw_ipcc_test_2": 1,
    "fao_fao_test_1": 0,
    "fao_fao_test_2": 1,
}
SCOREBOARD |= {"fao_ipcc_test_1_2": 5, "fao_ipcc_test_2": 0}

EXPECTED = {
    "cw_ipcc_test_1": [("AAA", 2020, "E", 10.0, 9.98, 0.02, "OK")],
    "cw_ipcc_test_2": [("AAA", 2020, 13.5, 14.0, 0.5, "NOT OK")],
    "fao_ipcc_test_2": [("AAA", 2020, 10050.0, 10050.0, 0.0, "OK")],
    "fao_fao_test_1": [("AAA", 2020, "FG", 1999.0, 1999.0, 0.0, "OK")],
    "fao_fao_test_2": [("AAA", 2020, 2010.0, 1999.0, 11.0, "NOT OK")],
    "data_quality_master": sorted(
        [
            (f"Result of {check} model", failures)
            for check, failures in SCOREBOARD.items()
        ]
        + [
            (f"Result of {source}_source_unit_test model (1 = very bad)", n)
            for source, n in (("cw", 0), ("fao", 1))
        ]
    ),
    "retail_split_check": [(9, 2020, 0.024999995, 0.0, None, 0.02, "OK")],
    "cw_drill_down": [
        ("AAA", 2020, "E", "Power", 6.0, 10.0, 0.6, 1),
        ("AAA", 2020, "E", "Transport", 3.98, 10.0, 0.398, 2),
    ],
    "fao_drill_down": [
        (1, "AAA", 2020, "A", 2, "Cattle", 1500.0, 2000.0, 0.75),
        (1, "AAA", 2020, "A", 3, "Rice", 499.0, 2000.0, 0.2495),
    ],
    "top_five_positive_differences": [(1, "BBB", 2.0, 6.0), (2, "AAA", 0.4, 4.0)],
    "lasting_differences": [("BBB", "cw", 2001, 2003, 3, 6.0)],
    "world_agrifood_share": [(2020, 1, 2010.0, 10050.0, 0.2)],
    "cw_revision_history": [
        (0, 2020, 1, 1, 10.0, day(1), day(2), None),
        (0, 2020, 2, 2, 12.5, day(2), None, 2.5),
        (0, 2021, 1, 1, 7.0, day(1), None, None),
    ],
    "cw_merge_report": [(1, 1, 1, 0), (2, 0, 1, 1)],
    "fao_superseded_exports": [(1, 1, 0, True), (2, 2, 1, False), (3, 1, 1, False)],
    "dimension_mapping_audit": [
        ("country", "2", "shared_code", 3),
        ("country", "3", "shared_code", 0),
        ("country", "4", "no_code", 0),
        ("cw_ipcc", "Ships", "one_source", 0),
        ("fao_fao", "4", "no_level", 1),
        ("fao_fao", "6", "no_total", 0),
        ("fao_ipcc", "4", "shared_total", 1),
        ("fao_ipcc", "5", "no_category", 1),
        ("fao_ipcc", "6", "shared_total", 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    years = (2001, 2002, 2003)
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        countries=[(1, "AAA"), (2, "BBB"), (3, "BBB"), (4, None)],
        ipcc_categories=[("A",), ("E",)],
        fao_categories=[("FG", "Farm gate", "A")],
        cw_items=[
            ("Energy", "E", 1),
            ("Power", "E", 2),
            ("Transport", "E", 2),
            ("Farming", "A", 1),
            ("Ships", "S", 1),
        ],
        fao_items=[
            (1, "Farming", "A", 1),
            (2, "Cattle", "A", 2, "FG", 2),
            (3, "Rice", "A", 2, "FG", 2),
            (4, "Energy", "E", 1, "FG", None),
            (5, "Farm gate", None, 3, "FG", 1),
            (6, "Heat", "E", 1, "PP", 2),
        ],
        cw_data=[
            (record_id, "AAA", sector, "Mt", 2020, value)
            for record_id, (sector, value) in enumerate(CW_VALUES.items())
        ]
        + [(9, "BBB", "Farming", "Mt", year, 3.0) for year in years],
        fao_data=[(1, item, 2020, "kt", value) for item, value in FAO_VALUES.items()]
        + [(2, 1, year, "kt", 1000.0) for year in years]
        + [
            (9, 1, 2020, "t", 1.0),
            (9, 6508, 2020, "kt", 0.024999995),
            (9, 4000001, 2020, "kt", 0.0),
        ],
        cw_requests=[
            (request_id, day(request_id), 2020, 2021) for request_id in (1, 2)
        ],
        cw_pages=[
            make_page(1, 1, [make_series(0, {2020: 10.0, 2021: 7.0})]),
            make_page(2, 2, [make_series(0, {2020: 12.5})]),
        ],
        fao_rows=make_archive_rows(1, [make_export_row(1, 1.0)])
        + make_archive_rows(2, [make_export_row(1, 2.0), make_export_row(2, 2.0)])
        + make_archive_rows(3, [make_export_row(2, 3.0)]),
    )
    yield from submit_jobs(spark, data_dir, EXPECTED)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_rows(results[name], EXPECTED[name])
