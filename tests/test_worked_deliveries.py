"""Test ingestion jobs against hand-calculated results for synthetic API responses and uploads."""

import pytest

from tests.making import (
    make_archive_rows,
    day,
    make_export_row,
    make_page,
    make_series,
    make_upload,
    write_tables,
)
from tests.worked import assert_rows, submit_jobs

MIXED_RESPONSE = [
    make_series(1, {2019: 5.0, 2020: 6.0}, sector="Power"),
    make_series(2, {2020: 7.0}, iso_code3="BBB"),
    make_series(3, {2020: None}, sector=None),
    make_series(4, {2020: 1.0}, gas="CO2"),
]
VALID_UPLOAD = make_upload(
    1,
    [
        make_export_row(1, 2000.0),
        make_export_row(2, 1.0, unit="t"),
        make_export_row(3, 1.0, element_code=7273),
    ],
)

TABLES = {
    "countries": [(124, "AAA"), (125, "BBB")],
    "cw_items": [("Energy", "E", 1)],
    "fao_items": [(1, "Energy", "E", 1)],
    "cw_data": [
        (1, "AAA", "Energy", "Mt", 2020, 1.0),
        (2, "BBB", "Energy", "Mt", 2020, 1.5),
    ],
    "fao_data": [(124, 1, 2020, "kt", 1000.0), (125, 1, 2020, "kt", 1000.0)],
    "cw_requests": [
        (1, day(1), 2020, 2020, ["AAA", "bbb ", "ZZZ", "ZZZ"]),
        (2, day(2)),
        (3, day(3), 2020, 2021),
        (4, day(4), 2020, 2020, ["BBB"]),
    ],
    "cw_pages": [
        make_page(1, 1, MIXED_RESPONSE),
        make_page(2, 3, [make_series(5, {2020: 1.0})] * 2),
        make_page(3, 4, "<html>"),
    ],
    "fao_uploads": [
        VALID_UPLOAD,
        VALID_UPLOAD,
        make_upload(2, [make_export_row(1, 1.0)] * 2),
        make_upload(3, []),
        make_upload(4, ""),
    ],
    "fao_rows": [
        *make_archive_rows(
            1,
            [
                make_export_row(1, 1000.0, item_name="Energy"),
                make_export_row(2, 5.0, unit="t"),
                make_export_row(None, 1.0, unit="t"),
            ],
        ),
        *make_archive_rows(
            2,
            [
                make_export_row(1, 1200.0, item_name="Energy"),
                make_export_row(2, 5.0, unit=None),
            ],
        ),
        *make_archive_rows(
            3, [make_export_row(1, 7.0, item_name="energy", area_code=125)] * 2
        ),
    ],
}

EXPECTED = {
    "cw_staged_rows": [
        (1, 1, "AAA", "Power", "Mt", 2020, 6.0, day(1)),
        *[(3, 5, "AAA", "Energy", "Mt", 2020, 1.0, day(3))] * 2,
    ],
    "cw_rejected_rows": [(1, 3, 1, 3, "AAA", None, 2020, None, "sector,value")],
    "cw_request_outcomes": [
        (1, 2020, 2020, 1, 0, 1, 0, "loaded"),
        (2, 2023, 2023, 0, 0, 0, 0, "empty"),
        (3, 2020, 2021, 1, 0, 2, 1, "repeated_key"),
        (4, 2020, 2020, 1, 1, 0, 0, "unreadable"),
    ],
    "cw_unanswered_regions": [
        (1, "ZZZ", False, None),
        (1, "bbb ", False, "BBB"),
        (4, "BBB", True, "BBB"),
    ],
    "cw_label_conflicts": [(1, "AAA", "Energy", "AAA", "Power", 1, 1, day(1))],
    "fao_upload_outcomes": [
        (1, "export_1.csv", 2, 3, "loaded", 2, True),
        (2, "export_2.csv", 1, 2, "repeated_key", 0, False),
        (3, "export_3.csv", 1, 0, "empty", 0, False),
        (4, "export_4.csv", 1, 0, "unreadable", 0, False),
    ],
    "fao_unit_warnings": [(1, "t", 2, 2), (2, None, 1, 2)],
    "fao_rejected_lines": [
        (1, 3, 124, None, 723113, 2020, 1.0, "missing_key"),
        (3, 1, 125, 1, 723113, 2020, 7.0, "repeated_key"),
        (3, 2, 125, 1, 723113, 2020, 7.0, "repeated_key"),
    ],
    "fao_merge_report": [(1, 1, 1, 0), (2, 0, 2, 1)],
    "fao_revision_history": [
        (124, 1, 2020, 1, 1, 1000.0, day(1), day(2), None),
        (124, 1, 2020, 2, 2, 1200.0, day(2), None, 200.0),
        (124, 2, 2020, 1, 1, 5.0, day(1), day(2), None),
        (124, 2, 2020, 2, 2, 5.0, day(2), None, 0.0),
    ],
    "fao_item_bootstrap": [
        (1, "Energy", 2, True, "E", 1, None, None),
        (1, "energy", 2, True, "E", 1, None, None),
        (2, None, 2, False, None, None, None, None),
    ],
    "most_delivered_areas": [(124, 5, 7), (125, 2, 7)],
    # AAA's CW vs. FAO values go from 1 vs. 1 to 6 vs. 2 Mt; the records received for BBB were not requested.
    "revision_rank_shift": [("AAA", 0.0, 2.0, 2, 1, 1), ("BBB", 0.5, 0.5, 1, 2, -1)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    yield from submit_jobs(
        spark, write_tables(tmp_path_factory.mktemp("deliveries"), **TABLES), EXPECTED
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_rows(results[name], EXPECTED[name])
