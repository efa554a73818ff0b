"""Tests for the CW load, using synthetic requests and responses."""

import json
from datetime import UTC, datetime

from crosstally.loads import jobs
from crosstally.loads.single import load_response
from crosstally.storage.warehouse import Layer
from crosstally.workspace import Workspace
from tests.making import day, make_page, collect_sorted_rows, make_series, write_tables

EXISTING_ROWS = [
    (1, "AAA", "Energy", "Mt", 2019, 1.0, day(90)),
    (1, "AAA", "Twin", "Mt", 2019, 1.1, None),
    (3, "CCC", "Energy", "Mt", 2018, 3.0, None),
]


def read_load_log(warehouse, table_name, *columns):
    return collect_sorted_rows(
        warehouse.spark.table(warehouse.catalog_name(Layer.LOADING, table_name)),
        *columns,
    )


def test_merge_updates_measures_preserves_labels_and_logs_every_request(
    spark, data_dir, warehouse
):
    write_tables(
        data_dir,
        cw_data=EXISTING_ROWS,
        cw_requests=[
            (request_id, day(10 - request_id), 2019, 2020) for request_id in range(1, 6)
        ],
        cw_pages=[
            make_page(
                1,
                2,
                [
                    make_series(1, {2019: 5.0, 2021: 9.0}),
                    make_series(2, {2019: 6.0, 2020: None}, sector="First"),
                ],
            ),
            make_page(
                2,
                1,
                [
                    make_series(1, {2019: 2.0}, iso_code3="AAB", unit=None),
                    make_series(2, {2019: 7.0}, sector="Later"),
                ],
            ),
            make_page(
                3,
                3,
                [
                    make_series(4, {2019: 1.0}),
                    make_series(5, {2019: 1.0}),
                    make_series(5, {2019: 1.0}),
                ],
            ),
            make_page(4, 4, [make_series(6, {2019: 1.0})]),
            make_page(5, 4, "<html>"),
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(jobs.cw_load(spark, data_dir, warehouse)) == [
            (1, "AAA", "Energy", None, 2019, 2.0, day(9)),
            (1, "AAA", "Twin", None, 2019, 2.0, day(9)),
            (2, "AAA", "First", "Mt", 2019, 7.0, day(9)),
            EXISTING_ROWS[2],
        ]
        statuses = ["loaded", "loaded", "repeated_key", "unreadable", "empty"]
        assert read_load_log(
            warehouse, "cw_request_log", "request_id", "status"
        ) == list(enumerate(statuses, 1))
        assert read_load_log(
            warehouse, "cw_quarantine", "id", "year", "missing_columns"
        ) == [(2, 2020, "value")]
        assert read_load_log(warehouse, "cw_unreadable_log", "page_id", "body") == [
            (5, "<html>")
        ]


def test_first_load_creates_the_table_and_never_overwrites_it(
    spark, tmp_path, warehouse
):
    for request_id in (7, 8):
        requests = [(request_id, day(request_id), 2020, 2020)]
        pages = [
            make_page(request_id, request_id, [make_series(request_id, {2020: 1.0})])
        ]
        input_dir = write_tables(
            tmp_path / str(request_id),
            cw_data=EXISTING_ROWS,
            cw_requests=requests,
            cw_pages=pages,
        )
        result_df = jobs.cw_first_load(spark, input_dir, warehouse)
    assert collect_sorted_rows(result_df, "id") == [(7,), (8,)]
    assert read_load_log(warehouse, "cw_data_stg", "id") == [(8,)]


def test_explicit_filters_override_request_filters(spark, data_dir):
    records = [
        make_series(series_id, {2018: 1.0, 2019: 2.0, 2020: 3.0}, iso_code3=code)
        for series_id, code in enumerate(["AAA", "BBB"])
    ]
    write_tables(
        data_dir,
        cw_requests=[(1, day(1), 2019, 2019, ["AAA"])],
        cw_pages=[make_page(1, 1, records)],
    )
    result_df = jobs.cw_load(spark, data_dir, end=2020, regions=["BBB"])
    assert collect_sorted_rows(result_df, "iso_code3", "year") == [
        ("BBB", 2019),
        ("BBB", 2020),
    ]


def test_loads_single_response_from_files_with_optional_filters(
    spark, tmp_path, warehouse
):
    current_year = datetime.now(UTC).year
    pages_dir = tmp_path / "answer [1]"
    pages_dir.mkdir()
    for series_id, country in enumerate(["AAA", "BBB"]):
        record = make_series(
            series_id, {2015: 1.0, 2016: 2.0, current_year: 3.0}, iso_code3=country
        )
        (pages_dir / f"{series_id}.json").write_text(
            json.dumps({"data": [record]}, indent=2)
        )
    workspace = Workspace(spark, tmp_path, warehouse)

    assert load_response(workspace, str(pages_dir)).staged_rows == 2
    assert (
        load_response(
            workspace, str(pages_dir), start=2016, end=2016, regions=["BBB"]
        ).status
        == "loaded"
    )
    assert collect_sorted_rows(workspace["cw_data"], "iso_code3", "year") == [
        ("AAA", current_year),
        ("BBB", 2016),
        ("BBB", current_year),
    ]

    (pages_dir / "failed download.json").touch()
    assert load_response(workspace, str(pages_dir), start=2015).status == "unreadable"


def test_series_with_null_country_matches_no_requested_region(
    spark, data_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = [make_series(1, {2020: 1.0}), make_series(2, {2020: 2.0}, iso_code3=None)]
    input_dir = write_tables(
        data_dir,
        cw_requests=[
            (1, day(1), 2020, 2020, None),
            (2, day(2), 2020, 2020, ["AAA", "BBB"]),
        ],
        cw_pages=[make_page(1, 1, records), make_page(2, 2, records)],
        countries=[(1, "AAA"), (2, "BBB")],
    )
    assert collect_sorted_rows(jobs.cw_unanswered_regions(spark, input_dir)) == [
        (2, "BBB", True, "BBB")
    ]
