"""Tests for loads whose changes are too large to broadcast, using highly compressible synthetic tables."""

import re
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from crosstally.catalog import JOBS
from crosstally.loads import cw, generations
from crosstally.loads.target import merge_with_retractions
from crosstally.operators import merge
from crosstally.operators.pairs import salted_join
from crosstally.sources import csv_exports
from crosstally.storage.scratch import materialize
from crosstally.workspace import Workspace
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_same_rows, run_statement
from tests.making import (
    make_csv_text,
    day,
    create_df,
    make_export_row,
    collect_sorted_rows,
    make_upload,
    write_tables,
)
from tests.test_scale import get_executed_plan


def capture_write_plans(monkeypatch) -> list[str]:
    """Return a list that collects the physical plan of each subsequent `DataFrameWriter.parquet` call."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


@pytest.fixture
def merges_of(spark, data_dir, monkeypatch):
    """Return a function that runs a job with broadcast merges disabled, checks its rows and returns its merge plans."""
    plans = capture_write_plans(monkeypatch)

    def run_job(job_name: str) -> list[str]:
        input_dir = write_tables(data_dir, **make_edge_case_tables(seed=4))
        assert_same_rows(
            JOBS[job_name](spark, input_dir), run_statement(job_name, input_dir)
        )
        return [
            plan for plan in plans if re.search(rf"\bsent(_{merge.UPDATED_BY})?#", plan)
        ]

    monkeypatch.setattr(merge, "fits_broadcast", lambda _: False)
    return run_job


def find_exchanges(plan: str) -> list[str]:
    return re.findall(r"\w*Exchange", plan)


def test_cw_load_does_not_broadcast_target_keys(merges_of):
    assert [find_exchanges(plan) for plan in merges_of("cw_load")] == [["Exchange"]]


def test_skewed_target_keys_are_not_broadcast(spark, data_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    rng = Random(1)
    target_df = Workspace(
        spark,
        write_tables(data_dir, cw_data=[(1, "AAA", "Energy", "Mt", 2020, 1.0)] * 5000),
    )["cw_data"]
    incoming_rows = [
        (series_id, "AAA", "Energy", "Mt", 2020, rng.random(), day(1))
        for series_id in range(3000)
    ]
    staged_df = create_df(spark, cw.MERGE_RULE.schema, incoming_rows).selectExpr(
        "*", "1L AS request_id"
    )
    merged_df = merge.merge_rows(target_df, staged_df, cw.MERGE_RULE)
    assert "Broadcast" not in get_executed_plan(merged_df)
    assert merged_df.filter("value < 1").count() == merged_df.count() == 7999


def test_page_stream_does_not_broadcast_target_keys(merges_of):
    assert [find_exchanges(plan) for plan in merges_of("cw_page_stream")] == [
        ["Exchange"]
    ]


def test_request_stream_does_not_broadcast_target_keys(merges_of):
    assert [find_exchanges(plan) for plan in merges_of("cw_request_stream")] == [
        ["Exchange"]
    ]


def test_full_refresh_does_not_broadcast_target_keys(merges_of):
    assert [find_exchanges(plan) for plan in merges_of("full_refresh")] == [
        ["Exchange"]
    ] * 2


def test_fao_load_scales_partitions_with_row_count(
    spark, data_dir, merges_of, monkeypatch
):
    monkeypatch.setattr(merge, "SORTED_PER_TASK", 50)
    (plan,) = merges_of("fao_load")
    (num_partitions,) = re.findall(
        r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert int(num_partitions) * 50 > Workspace(spark, data_dir)["fao_data"].count()


def test_arrival_stream_does_not_build_hash_table_of_target_keys(merges_of):
    assert [
        re.findall("HashAggregate|HashJoin", plan)
        for plan in merges_of("fao_arrival_stream")
    ] == [[]]


def test_reupload_stream_does_not_build_hash_table_of_target_keys(merges_of):
    assert [
        re.findall("HashAggregate|HashJoin", plan)
        for plan in merges_of("fao_reupload_stream")
    ] == [[]]


def test_incremental_refresh_shuffles_once_per_merge(merges_of):
    assert [
        find_exchanges(plan) for plan in merges_of("comparison_incremental_refresh")
    ] == [["Exchange"]] * 2


def create_staged_cw_df(spark, num_rows: int):
    """Create `num_rows` staged CW rows for a single request, with 30 years per series."""
    return spark.range(num_rows).selectExpr(
        *(
            "id div 30 AS id",
            "'AAA' AS iso_code3",
            "'Energy' AS sector",
            "'Mt' AS unit",
            "1990 + id % 30 AS year",
        ),
        *(
            "2D AS value",
            "timestamp_seconds(0) AS upload_timestamp_utc",
            "1L AS request_id",
        ),
    )


@pytest.mark.parametrize("copies", [1, 5000])
def test_large_change_set_is_not_broadcast_despite_small_file_size(
    spark, data_dir, copies
):
    workspace = Workspace(
        spark,
        write_tables(
            data_dir, cw_data=[(1, "AAA", "Energy", "Mt", 2000, 1.0)] * copies
        ),
    )
    merged_df = merge.merge_rows(
        workspace["cw_data"],
        materialize(create_staged_cw_df(spark, 240_000)),
        cw.MERGE_RULE,
    )
    assert "Broadcast" not in get_executed_plan(merged_df)
    assert merged_df.groupBy("value").count().collect() == [(2.0, 239_999 + copies)]


def test_keys_of_large_retracted_response_are_not_broadcast(
    spark, data_dir, monkeypatch
):
    workspace = Workspace(
        spark, write_tables(data_dir, cw_data=[(1, "AAA", "Energy", "Mt", 2000, 1.0)])
    )
    response_df = create_staged_cw_df(spark, 1_020_000)
    evaluated_requests_df = create_df(spark, "request_id long", [(1,)])
    merge_with_retractions(workspace, response_df, evaluated_requests_df, cw.MERGE_RULE)
    plans = capture_write_plans(monkeypatch)
    # Sort-based merges use no joins, so any remaining join on the merge key is against the retracted keys.
    monkeypatch.setattr(merge, "fits_broadcast", lambda _: False)
    merge_with_retractions(
        workspace, response_df.limit(0), evaluated_requests_df, cw.MERGE_RULE
    )
    assert re.findall(r"BroadcastHashJoin \[id#\d+L, year#", "".join(plans)) == []
    assert workspace["cw_data"].select("id", "year", "value").collect() == [
        (1, 2000, 1.0)
    ]


def test_salted_join_does_not_broadcast_large_inputs(spark):
    left_df, right_df = (
        materialize(
            create_staged_cw_df(spark, 700_000).selectExpr(
                "id", "year", f"value AS {alias}"
            )
        )
        for alias in "ab"
    )
    joined_df = salted_join(left_df, right_df, ["id", "year"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert joined_df.count() == 700_000


@pytest.mark.parametrize("resent", [0, 20])
def test_large_batch_is_aggregated_in_fixed_size_partitions(spark, monkeypatch, resent):
    monkeypatch.setattr(merge, "SORTED_PER_TASK", 40)
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 200)
    initial_df = create_staged_cw_df(spark, 1500)
    resent_df = create_staged_cw_df(spark, 45).drop("request_id", "value", "sector")
    later_requests_df = spark.range(2, 3 + resent).selectExpr(
        "id AS request_id", "id / 2 AS value", "string(id) AS sector"
    )
    staged_df = materialize(
        initial_df.unionByName(resent_df.crossJoin(later_requests_df))
    )
    plans = capture_write_plans(monkeypatch)
    merged_df = merge.merge_rows(
        create_df(spark, cw.MERGE_RULE.schema, []), staged_df, cw.MERGE_RULE
    )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plans[-1]
    )
    assert int(num_partitions) * 40 > staged_df.count()
    assert find_exchanges(plans[-1]).count("Exchange") == (2 if resent else 1)
    assert sorted(
        merged_df.groupBy("sector", merge.UPDATED_BY, "value").count().collect()
    ) == [
        ("Energy", 1, 2.0, 1455),
        ("Energy", 2 + resent, 1 + resent / 2, 45),
    ]


def test_incremental_refresh_shuffles_large_runs_by_series(
    merges_of, configure, monkeypatch
):
    configure({"spark.sql.debug.maxToStringFields": "100"})
    monkeypatch.setattr(merge, "SORTED_PER_TASK", 10)
    plans = capture_write_plans(monkeypatch)
    merges_of("comparison_incremental_refresh")
    shuffles = re.findall(
        r"hashpartitioning\(area_code#\w+, item_code#\w+, (\w+)#.*\n(.*)",
        "".join(plans),
    )
    assert [last_key for last_key, _ in shuffles] == ["block"] * 4
    assert all(re.search(r"value#\d+, year#", columns) for _, columns in shuffles[::2])


def test_reupload_stream_aggregates_large_batch_after_repartitioning(
    merges_of, monkeypatch
):
    monkeypatch.setattr(merge, "SORTED_PER_TASK", 10)
    plans = capture_write_plans(monkeypatch)
    merges_of("fao_reupload_stream")
    (aggregation_plan,) = (plan for plan in plans if "partial_max(struct(" in plan)
    assert re.findall("SortAggregate|REPARTITION_BY_NUM", aggregation_plan) == [
        "SortAggregate"
    ] * 2 + ["REPARTITION_BY_NUM"]


def test_corrections_are_compared_in_fixed_size_partitions(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(generations, "COMPARED_PER_TASK", 10)
    original_rows = [
        make_export_row(item, 1.0, year=year)
        for item in (1, 2)
        for year in range(1960, 2010)
    ]
    corrected_rows = [
        make_export_row(item, float(item), year=year)
        for item in (1, 2)
        for year in range(1965, 2020)
    ]
    uploads = [
        (upload_id, "exports", "totals.csv", day(upload_id), make_csv_text(rows))
        for upload_id, rows in enumerate(
            [original_rows, corrected_rows, corrected_rows]
        )
    ]
    plans = capture_write_plans(monkeypatch)
    log_df = JOBS["fao_reupload_stream"](
        spark, write_tables(data_dir, fao_uploads=uploads)
    )
    assert collect_sorted_rows(
        log_df, "upload_id", "corrects", "added", "changed", "left_behind"
    ) == [
        (0, None, None, None, None),
        (1, 0, 20, 45, 10),
        (2, 1, 0, 0, 0),
    ]
    _, num_partitions, before_shuffle = re.split(
        r", (\d+)\), REPARTITION_BY_NUM", plans[-1]
    )
    assert int(num_partitions) * 10 > len(original_rows) + 3 * len(corrected_rows)
    assert "Aggregate(keys=[correction" not in before_shuffle


@pytest.mark.parametrize("copies", [2, 60])
def test_many_uploads_are_sorted_in_fixed_size_partitions(
    spark, data_dir, monkeypatch, copies
):
    rows = [make_export_row(item, 1.0) for item in range(20)]
    upload_events = (
        [make_upload(upload_id, rows) for upload_id in range(30)]
        + [make_upload(30, "")]
        + [make_upload(31, rows)] * copies
    )
    uploads_df = Workspace(spark, write_tables(data_dir, fao_uploads=upload_events))[
        "fao_uploads"
    ]
    expected_df = csv_exports.parse_uploads(uploads_df)
    monkeypatch.setattr(csv_exports, "TEXT_PER_TASK", 2000)
    monkeypatch.setattr(csv_exports, "CHUNK_RECORDS", 8)
    parsed_df = csv_exports.parse_uploads(uploads_df)
    after_shuffle, num_partitions, before_shuffle = re.split(
        r", (\d+)\), REPARTITION_BY_NUM", get_executed_plan(parsed_df)
    )
    assert int(num_partitions) * 2000 > sum(len(text) for *_, text in upload_events)
    assert after_shuffle.count("SortAggregate") == 2
    # Only uploads with enough duplicates to skew a partition are still sorted before the repartition.
    assert before_shuffle.count("SortAggregate") == (
        2 if copies > csv_exports.COPIES_PER_TASK else 0
    )
    assert_same_rows(parsed_df, expected_df)
    assert collect_sorted_rows(parsed_df.groupBy("deliveries").count()) == [
        (1, 30 * 21 + 1),
        (copies, 21),
    ]
