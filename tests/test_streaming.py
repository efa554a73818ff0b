"""Test that streaming results match batch results regardless of input splits, arrival order and restarts."""

import os
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from crosstally.catalog import JOBS
from crosstally.storage.warehouse import Layer, Warehouse
from crosstally.streaming import deliveries, jobs, monitors
from crosstally.streaming.batches import start_foreach_batch
from crosstally.workspace import TABLES, Workspace
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_same_rows, run_statement
from tests.making import (
    make_archive_rows,
    make_csv_text,
    day,
    make_export_row,
    make_page,
    collect_sorted_rows,
    make_series,
    write_tables,
)

STREAMED_TABLES = {
    "cw_request_stream": ["cw_requests", "cw_pages"],
    "cw_page_stream": ["cw_pages"],
    "fao_reupload_stream": ["fao_uploads"],
    "fao_arrival_stream": ["fao_uploads"],
    "comparison_stream": ["cw_data", "fao_data"],
    "export_reconciliation_stream": ["fao_rows"],
    "upload_activity_stream": ["fao_rows"],
}
FINAL_BATCH_TABLES = {
    "cw_request_log",
    "fao_file_log",
    "yearly_totals",
    "export_checks",
    "upload_activity",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_recovers_from_failure_between_write_and_checkpoint(
    spark, data_dir, warehouse, monkeypatch, name
):
    tables = make_edge_case_tables(seed=2)
    stream_inputs = {
        table: Random(0).sample(tables[table], len(tables[table]))
        for table in STREAMED_TABLES[name]
    }
    write_tables(
        data_dir, **tables | {table: rows[::2] for table, rows in stream_inputs.items()}
    )
    assert_same_rows(
        JOBS[name](spark, data_dir, warehouse), run_statement(name, data_dir)
    )

    original_register = Warehouse.register

    def register_or_fail(self, layer, table, *args):
        if table in FINAL_BATCH_TABLES:
            raise OSError("made-up outage")
        return original_register(self, layer, table, *args)

    write_tables(
        data_dir, **{table: rows[1::2] for table, rows in stream_inputs.items()}
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(Warehouse, "register", register_or_fail)
        JOBS[name](spark, data_dir, warehouse)
    assert_same_rows(
        JOBS[name](spark, data_dir, warehouse), run_statement(name, data_dir)
    )


def test_reconciliation_result_is_updated_when_more_lines_arrive(
    spark, data_dir, warehouse
):
    total, *components = make_archive_rows(
        1, [make_export_row(1, 5.0), make_export_row(2, 2.0), make_export_row(2, 3.0)]
    )
    write_tables(
        data_dir, fao_items=[(1, None, "A", 1), (2, None, "A", 2)], fao_rows=[total]
    )
    assert collect_sorted_rows(
        jobs.export_reconciliation_stream(spark, data_dir, warehouse)
    ) == [(1, "A", 1, 1)]
    for component in components:
        write_tables(data_dir, fao_rows=[component])
    assert collect_sorted_rows(
        jobs.export_reconciliation_stream(spark, data_dir, warehouse, files_per_batch=1)
    ) == [(1, "A", 1, 0)]


def test_bytes_written_per_batch_do_not_grow_with_history(spark, data_dir, warehouse):
    write_tables(data_dir, fao_items=[(1, None, "A", 1), (2, None, "A", 2)])
    warehouse_sizes = [0]
    for file_id in range(1, 6):
        lines = [
            make_export_row(item, Random(file_id * area).random(), area_code=area)
            for area in range(2000)
            for item in (1, 2)
        ]
        jobs.export_reconciliation_stream(
            spark,
            write_tables(data_dir, fao_rows=make_archive_rows(file_id, lines)),
            warehouse,
        )
        warehouse_sizes.append(
            sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        )
    bytes_written = [after - before for before, after in pairwise(warehouse_sizes)]
    assert max(bytes_written) < 1.2 * min(bytes_written)


def test_stream_without_input_files_returns_empty_result(spark, data_dir):
    (data_dir / "fao_rows.parquet").mkdir(parents=True)
    result_df = jobs.upload_activity_stream(spark, data_dir)
    assert (result_df.columns[:2], result_df.count()) == (["day_start", "files"], 0)


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, data_dir, warehouse
):
    write_tables(data_dir, fao_rows=make_archive_rows(1, [make_export_row(1, 5.0)]))
    stream_df = Workspace(spark, data_dir).stream("fao_rows")
    processed_batches = []
    query = start_foreach_batch(
        stream_df,
        lambda batch_df, _: processed_batches.append(
            collect_sorted_rows(batch_df, "file_id")
        ),
        warehouse,
        "up",
        "1 second",
    )
    try:
        query.processAllAvailable()
        write_tables(data_dir, fao_rows=make_archive_rows(2, [make_export_row(1, 5.0)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert processed_batches == [[(1,)], [(2,)]]


def test_table_rejects_stale_batch_id_after_checkpoint_loss(spark, data_dir, warehouse):
    write_tables(data_dir, fao_rows=make_archive_rows(1, [make_export_row(1, 5.0)]))
    batch_df = monitors.classify_lines(Workspace(spark, data_dir)["fao_rows"])
    monitors.UPLOAD_ACTIVITY.add(batch_df, 4, warehouse)
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        monitors.UPLOAD_ACTIVITY.add(batch_df, 0, warehouse)


def test_bucket_files_are_aggregated_separately_and_late_file_does_not_overwrite(
    spark, tmp_path, warehouse
):
    bucket = tmp_path / "bucket"
    bucket.mkdir()
    workspace = Workspace(spark, tmp_path, warehouse)

    def upload_file(name, uploaded_at, *lines):
        (bucket / name).write_text(make_csv_text(lines))
        os.utime(bucket / name, (uploaded_at.timestamp(),) * 2)

    upload_file("total.csv", day(100), make_export_row(6818, 30.0))
    upload_file("part.csv", day(101), make_export_row(6991, 8.0))
    deliveries.watch_bucket(workspace, str(bucket))
    upload_file("late.csv", day(1), make_export_row(6818, 1.0), make_export_row(7, 7.0))
    deliveries.watch_bucket(workspace, str(bucket))

    assert collect_sorted_rows(workspace["fao_data"], "item_code", "value") == [
        (7, 7.0),
        (6818, 30.0),
        (6991, 8.0),
        (5000003, None),
    ]


def test_every_bucket_upload_is_logged_and_reuploads_are_diffed(
    spark, tmp_path, warehouse
):
    bucket = tmp_path / "bucket"
    (bucket / "_in 50%").mkdir(parents=True)

    def upload_file(name, uploaded_at, text):
        (bucket / name).write_text(text)
        os.utime(bucket / name, (uploaded_at.timestamp(),) * 2)

    def run_stream():
        log_df = jobs.fao_reupload_stream(
            spark, tmp_path, warehouse, bucket=str(bucket)
        )
        return collect_sorted_rows(
            log_df,
            "file_name",
            "generation",
            "status",
            "added",
            "changed",
            "left_behind",
        )

    upload_file(
        "a.csv",
        day(1),
        make_csv_text(
            [
                make_export_row(1, 1.0),
                make_export_row(2, 2.0),
                make_export_row(3, 3.0),
                make_export_row(4, 4.0),
            ]
        ),
    )
    upload_file("_in 50%/_b.csv", day(1), make_csv_text([make_export_row(9, 9.0)]))
    upload_file("_in 50%/empty.csv", day(1), "")
    other_entries = [
        ("_in 50%/_b.csv", 1, "loaded", *[None] * 3),
        ("_in 50%/empty.csv", 1, "unreadable", *[None] * 3),
    ]
    first_upload_entry = ("a.csv", 1, "loaded", None, None, None)
    assert run_stream() == [*other_entries, first_upload_entry]

    upload_file(
        "a.csv",
        day(2),
        make_csv_text(
            [
                make_export_row(1, 1.00001),
                make_export_row(2, 7.0),
                make_export_row(3, None),
                make_export_row(5, 5.0),
            ]
        ),
    )
    assert (
        run_stream()
        == run_stream()
        == [*other_entries, first_upload_entry, ("a.csv", 2, "loaded", 1, 2, 1)]
    )
    stored_rows = collect_sorted_rows(
        Workspace(spark, tmp_path, warehouse)["fao_data"], "item_code", "value"
    )
    assert stored_rows == [
        (1, 1.00001),
        (2, 7.0),
        (3, None),
        (4, 4.0),
        (5, 5.0),
        (9, 9.0),
    ]


def test_paginated_response_is_stored_only_while_complete(spark, data_dir, warehouse):
    def ingest_pages(*pages):
        result_df = jobs.cw_page_stream(
            spark, write_tables(data_dir, cw_pages=pages), warehouse
        )
        log_df = spark.table(warehouse.catalog_name(Layer.LOADING, "cw_request_log"))
        return collect_sorted_rows(
            result_df, "id", "value", "request_id", "pages"
        ), dict(collect_sorted_rows(log_df, "request_id", "status"))

    existing_rows = [
        (1, "AAA", "Energy", "Mt", 2020, 0.5),
        (3, "AAA", "Energy", "Mt", 2020, 0.3),
    ]
    write_tables(
        data_dir,
        cw_data=existing_rows,
        cw_requests=[(n, day(n), 2020, 2020) for n in (1, 2)],
    )
    second_request_series = [
        make_series(series_id, {2020: 2.0}) for series_id in (1, 2, 3)
    ]
    assert ingest_pages(
        make_page(1, 1, [make_series(1, {2020: 1.0})]),
        make_page(2, 2, second_request_series),
        make_page(9, 99, second_request_series),
    ) == (
        [(series_id, 2.0, 2, 1) for series_id in (1, 2, 3)],
        {1: "loaded", 2: "loaded"},
    )
    assert ingest_pages(make_page(3, 2, [], page_no=3)) == (
        [(1, 1.0, 1, 1), (3, 0.3, None, None)],
        {1: "loaded", 2: "held"},
    )
    assert ingest_pages(make_page(4, 2, [make_series(4, {2020: 2.0})], page_no=2)) == (
        [(series_id, 2.0, 2, 3) for series_id in (1, 2, 3, 4)],
        {1: "loaded", 2: "loaded"},
    )


@pytest.mark.parametrize(
    "name",
    [name for name in STREAMED_TABLES if "page" not in name and "reupload" not in name],
)
def test_stream_reads_partitioned_tables(spark, awkward_dir, data_dir, name):
    partition_column_by_table = {
        "cw_requests": "start_year",
        "cw_pages": "page_no",
        "fao_uploads": "bucket_name",
    }
    for table, (stored_name, _) in TABLES.items():
        partition_columns = (
            [partition_column_by_table.get(table, "year")]
            if table in STREAMED_TABLES[name]
            else None
        )
        arrow_table = pq.read_table(f"{awkward_dir}/{stored_name}.parquet")
        pq.write_to_dataset(
            arrow_table, data_dir / f"{stored_name}.parquet", partition_columns
        )
    assert_same_rows(JOBS[name](spark, data_dir), run_statement(name, awkward_dir))
