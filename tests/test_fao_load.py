"""Tests for the FAO load, using synthetic exports."""

import pytest
from pyspark.sql import functions as F

from crosstally.loads import jobs, target
from crosstally.loads.single import load_export
from crosstally.quality.jobs import remainder_audit, retail_split_check
from crosstally.storage.warehouse import Layer
from crosstally.workspace import Workspace
from tests.making import (
    make_archive_rows,
    make_csv_text,
    day,
    make_export_row,
    collect_sorted_rows,
    make_upload,
    write_tables,
)

NOTE = "Calculated entry"
WORKED_EXAMPLE = [
    make_export_row(6508, 10.0, 7273),
    make_export_row(6508, 2.0, 724413),
    make_export_row(6508, 1.0, 724313),
    make_export_row(6508, 4.0, 717815, unit="t"),
    make_export_row(6508, 17.0),
    make_export_row(6994, 20.0),
    make_export_row(6504, None),
    make_export_row(6994, 18.0, 7273),
    make_export_row(6821, 100.0),
    make_export_row(6817, 50.0),
    make_export_row(6991, 8.0, flag="X"),
    make_export_row(6818, 30.0),
    make_export_row(6821, 9.0, area_code=524),
    make_export_row(6994, 3.0, area_code=324),
    make_export_row(6994, 500.0, domain_code="GN"),
    make_export_row(6994, 500.0, source_code=3051),
]


def read_load_log(warehouse, table_name, *columns):
    return collect_sorted_rows(
        warehouse.spark.table(warehouse.catalog_name(Layer.LOADING, table_name)),
        *columns
    )


def test_transform_adds_five_items_and_only_warns_on_unexpected_units(
    spark, data_dir, caplog
):
    result_df = jobs.fao_transform(
        spark, write_tables(data_dir, fao_rows=make_archive_rows(1, WORKED_EXAMPLE))
    )
    assert result_df.count() == 15
    assert collect_sorted_rows(
        result_df.filter(F.col("note") == NOTE),
        "area_code",
        "item_code",
        "unit",
        "value",
        "flag",
    ) == [
        (124, 4000001, "kt", 13.0, None),
        (124, 4000002, "t", 4.0, "E"),
        (124, 5000001, "kt", 67.0, None),
        (124, 5000002, "kt", 46.0, "E"),
        (124, 5000003, "kt", 22.0, "X"),
        (324, 5000001, "kt", None, None),
    ]
    assert "1 file(s) hold values in units other than kt" in caplog.text


def test_sums_treat_nulls_as_zero_but_single_components_propagate_null(spark, data_dir):
    rows = [
        make_export_row(6508, None, 7273),
        make_export_row(6508, float("nan"), 7273),
        make_export_row(6821, 5.0),
        make_export_row(6991, None),
        make_export_row(6818, 3.0),
    ]
    entries_df = jobs.fao_calculated_entries(
        spark, write_tables(data_dir, fao_rows=make_archive_rows(1, rows))
    )
    assert collect_sorted_rows(
        entries_df, "item_code", "total_value", "parts", "parts_value", "value"
    ) == [
        (4000001, None, 2, 0.0, 0.0),
        (5000001, 5.0, 1, 0.0, 5.0),
        (5000003, 3.0, 1, None, None),
    ]


def test_calculated_items_pass_audits_until_a_partial_upload(
    spark, data_dir, warehouse
):
    jobs.fao_first_load(
        spark,
        write_tables(data_dir, fao_rows=make_archive_rows(1, WORKED_EXAMPLE[:12])),
        warehouse,
    )
    assert collect_sorted_rows(
        retail_split_check(spark, data_dir, warehouse), "status"
    ) == [("OK",)]
    assert (
        collect_sorted_rows(remainder_audit(spark, data_dir, warehouse), "status")
        == [("OK",)] * 3
    )

    jobs.fao_load(
        spark,
        write_tables(
            data_dir, fao_uploads=[make_upload(2, [make_export_row(6818, 31.0)])]
        ),
        warehouse,
    )
    stale_df = remainder_audit(spark, data_dir, warehouse).filter("status = 'NOT OK'")
    assert collect_sorted_rows(stale_df, "item_code", "values_difference") == [
        (5000003, 1.0)
    ]


def test_extracted_item_element_pairs_are_configurable(spark, data_dir):
    rows = [
        make_export_row(item, 1.0, element)
        for item, element in [(1, 2), (2, 1), (None, 2), (1, 2)]
    ]
    write_tables(data_dir, fao_rows=make_archive_rows(1, rows))
    result_df = jobs.fao_extract_pairs(spark, data_dir, pairs=[(1, 2), (1, 2), (2, 2)])
    assert collect_sorted_rows(result_df, "line_no", "side") == list(
        enumerate(["extracted", "remaining", "remaining", "extracted"], 1)
    )
    assert (
        collect_sorted_rows(jobs.fao_extract_pairs(spark, data_dir, pairs=[]), "side")
        == [("remaining",)] * 4
    )


def test_load_merges_or_skips_files_independently_and_is_idempotent(
    spark, data_dir, warehouse
):
    existing_rows = [(124, 1, 2020, "kt", 5.0, "A", "old", day(99))] * 2 + [
        (124, 9, 2020, "kt", 9.0, None, None, None)
    ]
    uploads = [
        make_upload(
            1,
            [
                make_export_row(1, None, flag=None),
                make_export_row(2, 2.0, unit="t"),
                make_export_row(None, 1.0),
            ],
            day(5),
        ),
        make_upload(
            2,
            [make_export_row(1, 7.0), make_export_row(2, 7.0), make_export_row(3, 3.0)],
            day(4),
        ),
        make_upload(
            3,
            [make_export_row(9, 0.0), make_export_row(4, 1.0), make_export_row(4, 1.0)],
        ),
        make_upload(4, [make_export_row(9, 0.0), make_export_row(5, "five")]),
    ]
    write_tables(data_dir, fao_data=existing_rows, fao_uploads=[*uploads, uploads[0]])
    for _ in range(2):
        assert collect_sorted_rows(jobs.fao_load(spark, data_dir, warehouse)) == [
            *[(124, 1, 2020, "kt", None, None, None, day(5))] * 2,
            (124, 2, 2020, "t", 2.0, "E", None, day(5)),
            (124, 3, 2020, "kt", 3.0, "E", None, day(4)),
            existing_rows[2],
        ]
        assert read_load_log(
            warehouse, "fao_file_log", "file_id", "deliveries", "status", "unit_warning"
        ) == [
            (1, 2, "loaded", True),
            (2, 1, "loaded", False),
            (3, 1, "repeated_key", False),
            (4, 1, "unreadable", False),
        ]
        quarantined = [
            (1, 3, "missing_key"),
            (3, 2, "repeated_key"),
            (3, 3, "repeated_key"),
        ]
        assert (
            read_load_log(warehouse, "fao_quarantine", "file_id", "line_no", "reason")
            == quarantined
        )
        assert read_load_log(warehouse, "fao_unreadable_log", "file_id", "defect") == [
            (4, "Value is not a number")
        ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, data_dir, warehouse, monkeypatch
):
    jobs.fao_first_load(
        spark,
        write_tables(
            data_dir, fao_rows=make_archive_rows(1, [make_export_row(1, 1.0)])
        ),
        warehouse,
    )
    write_tables(data_dir, fao_rows=make_archive_rows(2, [make_export_row(1, 2.0)]))

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(
            target,
            "apply_changes",
            lambda df, *_: df.filter(F.raise_error("made-up outage").isNull()),
        )
        jobs.fao_bulk_merge(spark, data_dir, warehouse)
    assert collect_sorted_rows(
        spark.table(warehouse.catalog_name(Layer.SOURCES, "fao_data")), "value"
    ) == [(1.0,)]
    assert read_load_log(warehouse, "fao_file_log", "file_id") == [(1,)]

    assert collect_sorted_rows(
        jobs.fao_bulk_merge(spark, data_dir, warehouse), "value"
    ) == [(2.0,)]


def test_filters_upload_events_by_bucket_and_file_name(spark, data_dir):
    other_bucket_upload = (
        3,
        "elsewhere",
        "export_1.csv",
        day(3),
        make_csv_text([make_export_row(3, 1.0)]),
    )
    write_tables(
        data_dir,
        fao_uploads=[
            make_upload(1, [make_export_row(1, 1.0)]),
            make_upload(2, [make_export_row(2, 1.0)]),
            other_bucket_upload,
        ],
    )
    assert collect_sorted_rows(
        jobs.fao_load(spark, data_dir, bucket="exports", file_name="export_1.csv"),
        "item_code",
    ) == [(1,)]


def test_loads_single_export_directly_from_bucket(spark, tmp_path, warehouse):
    (tmp_path / "export [2020].csv").write_text(
        make_csv_text(WORKED_EXAMPLE), encoding="utf-8-sig"
    )
    workspace = Workspace(spark, tmp_path, warehouse)
    result = load_export(workspace, str(tmp_path), "export [2020].csv")
    assert (result.status, result.lines_read, result.rows_loaded) == ("loaded", 16, 15)
    assert workspace["fao_data"].count() == 15
