"""Test share and audit jobs against hand-calculated results for one year of synthetic data in both hierarchies."""

import pytest

from tests.making import write_tables
from tests.worked import assert_rows, submit_jobs

FAO_VALUES = {
    1: 400.0,
    2: 600.0,
    3: 300.0,
    4: 100.0,
    5: 200.0,
    6: 500.0,
    7: 125.0,
    6518: 625.0,
    6825: 1000.0,
}

TABLES = {
    "countries": [(1, "AAA")],
    "ipcc_categories": [("A",), ("E",)],
    "fao_categories": [("FG", "Farm gate", "A"), ("LU", "Land use", "A")],
    "cw_items": [
        ("Farming", "A", 1),
        ("Energy", "E", 1),
        ("Power", "E", 2),
        ("Ships", "S", 1),
    ],
    "fao_items": [
        (1, "Farming", "A", 1),
        (2, "Energy", "E", 1),
        (3, "Cattle", "A", 2, "FG", 2),
        (4, "Fires", "A", 2, "LU", 2),
        (5, "Tractors", "E", 2, "FG", 2),
        (6, "Farm gate", None, None, "FG", 1),
        (7, "Land use", None, None, "LU", 1),
    ],
    "cw_data": [
        (1, "AAA", "Energy", "Mt", 2020, 6.0),
        (2, "AAA", "Power", "Mt", 2020, 5.0),
        (3, "AAA", "Farming", None, 2020, 2.0),
        (4, "EU", "Power", "Mt", 2020, 1.0),
        (4, "EU", "Power", "Mt", 2020, 3.0),
    ],
    "fao_data": [
        *((1, item, 2020, "kt", value) for item, value in FAO_VALUES.items()),
        (9, 3, 2020, "t", float("nan")),
    ],
}

EXPECTED = {
    "agrifood_share": [("AAA", 2020, 625.0, 1000.0, 375.0, 0.625)],
    "agrifood_subcategories": [
        ("AAA", 2020, "FG", "Farm gate", 500.0, 0.8),
        ("AAA", 2020, "LU", "Land use", 125.0, 0.2),
    ],
    "sector_shares": [
        ("cw", 2020, "A", 1, 2.0, 0.25),
        ("cw", 2020, "E", 1, 6.0, 0.75),
        ("fao", 2020, "A", 1, 0.4, 0.4),
        ("fao", 2020, "E", 1, 0.6, 0.6),
    ],
    "hierarchy_crosstab": [
        (2020, "A", "FG", 300.0, 0.75, 0.6),
        (2020, "A", "LU", 100.0, 0.25, 1.0),
        (2020, "E", "FG", 200.0, 1.0, 0.4),
    ],
    "key_items": [
        ("AAA", 2020, 1, 3, 300.0, 3 / 6, 3 / 6),
        ("AAA", 2020, 2, 5, 200.0, 2 / 6, 5 / 6),
        ("AAA", 2020, 3, 4, 100.0, 1 / 6, 1.0),
    ],
    "orphan_components": [
        ("cw_ipcc", "EU", 2020, "E", 2, 4.0),
        ("fao_fao", "9", 2020, "FG", 1, None),
        ("fao_ipcc", "9", 2020, "A", 1, None),
    ],
    "level_interchange": [
        ("cw", "AAA", 2020, 8.0, 7.0, 1.0, "NOT OK"),
        ("fao", "AAA", 2020, 1000.0, 600.0, 400.0, "NOT OK"),
    ],
    "unmatched_codes": [
        ("cw_data", "iso_code3", "EU", 2),
        ("cw_sector_dim", "ipcc_category_code", "S", 1),
        ("fao_data", "area_code", "9", 1),
        ("fao_data", "item_code", "6518", 1),
        ("fao_data", "item_code", "6825", 1),
    ],
    "stored_repeated_keys": [("cw_data", "4", 2020, 2, 1.0, 3.0, True)],
    "stored_null_profile": sorted(
        [
            *(
                ("cw_data", name, True, 5, 0, "OK")
                for name in ("id", "iso_code3", "sector", "year", "value")
            ),
            ("cw_data", "unit", False, 5, 1, "OK"),
            ("cw_data", "upload_timestamp_utc", False, 5, 5, "OK"),
            *(
                ("fao_data", name, True, 10, 0, "OK")
                for name in ("area_code", "item_code", "year")
            ),
            ("fao_data", "unit", False, 10, 0, "OK"),
            ("fao_data", "value", False, 10, 1, "OK"),
            *(
                ("fao_data", name, False, 10, 10, "OK")
                for name in ("flag", "note", "upload_timestamp_utc")
            ),
        ]
    ),
    "fao_source_unit_test": [("NOT OK",)],
    "reconciliation_error_summary": [
        ("cw_ipcc_test_1", 1, 1, 0, 1.0, 1 / 6),
        ("cw_ipcc_test_2", 0, 0, 0, None, None),
        ("fao_fao_test_1", 2, 1, 0, 25.0, 0.2),
        ("fao_fao_test_2", 1, 0, 0, None, None),
        ("fao_ipcc_test_1", 1, 0, 0, None, None),
        ("fao_ipcc_test_1_2", 1, 0, 0, None, None),
        ("fao_ipcc_test_2", 1, 0, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    yield from submit_jobs(
        spark, write_tables(tmp_path_factory.mktemp("composition"), **TABLES), EXPECTED
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_rows(results[name], EXPECTED[name])
