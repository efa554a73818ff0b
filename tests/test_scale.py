"""Test physical plan properties that determine whether jobs scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from crosstally.catalog import JOBS
from crosstally.loads.fao import MERGE_RULE
from crosstally.loads.target import merge_into_target
from crosstally.operators.merge import merge_rows
from crosstally.workspace import Workspace
from tests.making import day, create_df, write_tables


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(JOBS["agrifood_share"](spark, sample_dir))
    assert "In(item_code, [6518,6825])" in plan
    assert (
        "ReadSchema: struct<area_code:bigint,item_code:bigint,year:bigint,value:double>"
        in plan
    )
    assert "EqualTo(domain_code,GT), EqualTo(source_code,3050)" in get_executed_plan(
        JOBS["fao_unit_warnings"](spark, sample_dir)
    )


@pytest.fixture
def one_crowded_total(data_dir, configure):
    """Write synthetic fact tables where one FAO key holds most rows, and lower the skew thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )
    for file_index in range(4):
        write_tables(
            data_dir,
            fao_data=[
                (1, 1, 2020, "kt", file_index + row_index / 7)
                for row_index in range(2000)
            ],
        )
    return write_tables(
        data_dir,
        fao_data=[
            (area, item, 2020, "kt", 1.0, None, None, day(1))
            for area in range(40)
            for item in (1, 2)
        ],
        cw_data=[(area, f"C{area}", "Farming", "Mt", 2020, 1.0) for area in range(40)],
        fao_items=[(1, None, "A", 1), (2, None, "A", 2)],
        cw_items=[("Farming", "A", 1)],
        ipcc_categories=[("A",)],
        countries=[(area, f"C{area}") for area in range(40)],
    )


def find_skew_joins(df: DataFrame) -> list[str]:
    df.collect()
    return re.findall(r"SortMergeJoin\(skew=true\) .*", get_executed_plan(df))


@pytest.mark.parametrize(
    ("name", "partners"),
    [
        ("fao_ipcc_test_1", ["totals", "components", "sums", "countries"]),
        ("difference_by_category", ["totals", "countries", "cw"]),
    ],
)
def test_every_join_on_hot_key_is_skew_optimized(
    spark, one_crowded_total, name, partners
):
    assert len(find_skew_joins(JOBS[name](spark, one_crowded_total))) == len(partners)


def test_merge_uses_skew_join_for_hot_key(spark, one_crowded_total):
    target_df = Workspace(spark, one_crowded_total)["fao_data"]
    staged_df = target_df.filter("upload_timestamp_utc IS NOT NULL").selectExpr(
        "*", "1L AS file_id"
    )
    merged_df = merge_rows(target_df, staged_df, MERGE_RULE)
    assert [join.split()[-1] for join in find_skew_joins(merged_df)] == ["LeftOuter"]
    # The only other join is an anti join against the deduplicated target keys.
    assert set(re.findall(r"Left\w+", get_executed_plan(merged_df))) == {
        "LeftOuter",
        "LeftAnti",
    }


def test_quality_summary_uses_skew_join_for_hot_key(
    spark, one_crowded_total, many_partitions
):
    assert any(
        "year" in join
        for join in find_skew_joins(
            JOBS["data_quality_master"](spark, one_crowded_total)
        )
    )


def test_quality_summary_scans_each_fact_table_twice(spark, awkward_dir, written_plans):
    plan = get_executed_plan(JOBS["data_quality_master"](spark, awkward_dir))
    assert (plan.count("fao_data.parquet"), plan.count("cw_data.parquet")) == (2, 2)


@pytest.mark.parametrize(
    "name",
    [
        "fao_transform",
        "fao_bulk_merge",
        "fao_first_load",
        "fao_calculated_entries",
        "fao_merge_report",
        "fao_revision_history",
        "fao_superseded_exports",
    ],
)
def test_archive_is_scanned_twice(spark, awkward_dir, written_plans, name):
    result_plan = get_executed_plan(JOBS[name](spark, awkward_dir))
    assert "".join([*written_plans, result_plan]).count("fao_rows.parquet") == 2


def test_small_merge_does_not_shuffle_target_rows(
    spark, awkward_dir, warehouse, written_plans
):
    workspace = Workspace(spark, awkward_dir, warehouse)
    row = (1, 1, 2020, "kt", 1.0, None, None, day(1))
    staged_df = create_df(spark, MERGE_RULE.schema, [row]).selectExpr("*", "1L file_id")
    for _ in range(2):
        merge_into_target(workspace, staged_df, MERGE_RULE)
    assert "BroadcastHashJoin" in written_plans[-1]
    # Only the matched keys are shuffled.
    assert re.findall(r"- Exchange .*\n\W*(\w+)", written_plans[-1]) == [
        "HashAggregate"
    ]
