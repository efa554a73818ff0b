"""Test multi-step pipelines against a persistent warehouse."""

import pytest

from crosstally.loads import fao
from crosstally.loads.jobs import cw_load, fao_bulk_merge, fao_load
from crosstally.models.jobs import datasets_comparison
from crosstally.plans import jobs
from crosstally.plans.incremental import IncrementalComparison
from crosstally.sources.csv_exports import normalize_archive_lines
from crosstally.storage.warehouse import Layer
from crosstally.workspace import Workspace
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_same_rows, run_statement
from tests.making import (
    make_archive_rows,
    day,
    make_export_row,
    make_page,
    collect_sorted_rows,
    make_series,
    make_upload,
    write_tables,
)


def test_models_are_published_by_layer_and_reflect_later_loads(
    spark, data_dir, warehouse
):
    tables = make_edge_case_tables(seed=3)
    write_tables(
        data_dir,
        **tables
        | {
            "fao_data": [],
            "fao_uploads": [make_upload(1, [make_export_row(1, 1.0, area_code=1)])],
        },
    )
    built_models = collect_sorted_rows(jobs.model_build(spark, data_dir, warehouse))
    catalog_entries = [
        (table.name, layer, {"EXTERNAL": "table", "VIEW": "view"}[table.tableType])
        for layer in (Layer.STAGING, Layer.CORE, Layer.QUALITY)
        for table in spark.catalog.listTables(f"{warehouse.prefix}{layer}")
    ]
    assert sorted(catalog_entries) == [row[:3] for row in built_models]

    view = warehouse.catalog_name(Layer.QUALITY, "fao_ipcc_test_1")
    table = warehouse.catalog_name(Layer.STAGING, "stg_fao_ipcc_level_1")
    fao_load(spark, data_dir, warehouse)
    assert (spark.table(view).count(), spark.table(table).count()) == (1, 0)

    assert_same_rows(
        jobs.full_refresh(spark, data_dir, warehouse),
        run_statement("full_refresh", data_dir),
    )
    assert (spark.table(view).count(), spark.table(table).count()) == (1, 1)


def test_incremental_refresh_is_idempotent_and_independent_of_run_count(
    spark, awkward_dir, warehouse
):
    expected = run_statement("comparison_incremental_refresh", awkward_dir)
    assert_same_rows(
        jobs.comparison_incremental_refresh(spark, awkward_dir, warehouse, runs=3),
        expected,
    )
    assert_same_rows(
        jobs.comparison_incremental_refresh(spark, awkward_dir, warehouse, runs=1),
        expected,
    )


def test_incremental_merge_rewrites_only_affected_buckets(spark, data_dir, warehouse):
    write_tables(
        data_dir,
        countries=[(area, f"C{area}") for area in range(12)],
        cw_items=[("Farming", "A", 1)],
        fao_items=[(1, None, "A", 1)],
        cw_data=[(area, f"C{area}", "Farming", "Mt", 2020, 3.0) for area in range(12)],
        fao_data=[(area, 1, 2020, "kt", 1000.0) for area in range(12)],
        fao_rows=make_archive_rows(
            1,
            [
                make_export_row(1, 2000.0, area_code=5),
                make_export_row(2, 1.0, area_code=6),
            ],
        ),
    )
    workspace = Workspace(spark, data_dir, warehouse)
    comparison = IncrementalComparison(workspace)
    folders_before = set(comparison.table.snapshot().folders.values())
    comparison.merge(
        fao.transform(normalize_archive_lines(workspace["fao_rows"])).rows()
    )

    assert (
        len(folders_before & set(comparison.table.snapshot().folders.values()))
        == len(folders_before) - 1
        > 0
    )
    refreshed_df = comparison.table.read().filter(
        "refreshed_at IS NOT NULL OR fao_value <> 1"
    )
    assert collect_sorted_rows(
        refreshed_df, "country_code", "fao_value", "refreshed_at"
    ) == [("C5", 2.0, day(1))]


@pytest.fixture
def rival_deliveries(data_dir):
    """Write an upload and an archived file that share a file ID and one merge key, plus a CW API response."""
    null_key_row = make_export_row(None, 0.0)
    return write_tables(
        data_dir,
        countries=[(124, "AAA"), (125, "BBB")],
        cw_items=[("Energy", "A", 1)],
        fao_items=[(1, None, "A", 1)],
        cw_data=[
            (1, "AAA", "Energy", "Mt", 2020, 3.0),
            (2, "BBB", "Energy", "Mt", 2020, 3.0),
        ],
        fao_data=[(area, 1, 2020, "kt", 500.0) for area in (124, 125)],
        fao_uploads=[
            make_upload(
                1,
                [
                    make_export_row(1, 1000.0),
                    make_export_row(1, 7000.0, area_code=125),
                    null_key_row,
                ],
                day(10),
            )
        ],
        fao_rows=make_archive_rows(
            1, [null_key_row, make_export_row(1, 2000.0)], day(1)
        ),
        cw_requests=[(1, day(1), 2020, 2020)],
        cw_pages=[make_page(1, 1, [make_series(2, {2020: 9.0})])],
    )


@pytest.mark.parametrize(
    "loads, winner",
    [((fao_load, fao_bulk_merge), 2000.0), ((fao_bulk_merge, fao_load), 1000.0)],
)
def test_last_write_wins_across_channels_and_both_loads_are_logged(
    spark, rival_deliveries, warehouse, loads, winner
):
    for load in loads:
        result_df = load(spark, rival_deliveries, warehouse)
    assert collect_sorted_rows(result_df, "area_code", "value") == [
        (124, winner),
        (125, 7000.0),
    ]
    for log_name, column, expected in (
        ("fao_file_log", "lines_read", (2, 3)),
        ("fao_quarantine", "line_no", (1, 3)),
    ):
        log_df = spark.table(warehouse.catalog_name(Layer.LOADING, log_name))
        assert collect_sorted_rows(log_df, "channel", column) == list(
            zip(("archive", "upload"), expected)
        )


def test_refresh_picks_up_changes_from_other_loads(spark, rival_deliveries, warehouse):
    def run_refresh():
        result_df = jobs.comparison_incremental_refresh(
            spark, rival_deliveries, warehouse, runs=1
        )
        return collect_sorted_rows(result_df, "country_code", "cw_value", "fao_value")

    assert run_refresh() == [("AAA", 3.0, 2.0), ("BBB", 3.0, 0.5)]
    fao_load(spark, rival_deliveries, warehouse)
    assert run_refresh() == [("AAA", 3.0, 2.0), ("BBB", 3.0, 7.0)]
    cw_load(spark, rival_deliveries, warehouse)
    current_df = IncrementalComparison(
        Workspace(spark, rival_deliveries, warehouse)
    ).table.read()
    assert collect_sorted_rows(current_df, "country_code", "cw_value") == [
        ("AAA", 3.0),
        ("BBB", 9.0),
    ]
    assert_same_rows(
        current_df.drop("refreshed_at"),
        datasets_comparison(spark, rival_deliveries, warehouse),
    )


def test_descriptions_are_read_from_catalog_and_preserved_on_rebuild(
    spark, rival_deliveries, warehouse
):
    data_dictionary = collect_sorted_rows(
        jobs.model_catalog(spark, rival_deliveries, warehouse)
    )
    assert [row[:6] for row in data_dictionary[:3] + data_dictionary[10:12]] == [
        ("datasets_comparison", 0, None, None, 2, True),
        ("datasets_comparison", 1, "country_code", "string", 2, True),
        ("datasets_comparison", 2, "year", "bigint", 2, False),
        ("datasets_comparison", 10, "fao_yoy_difference", "double", 0, True),
        ("datasets_comparison_overview", 0, None, None, 2, True),
    ]
    assert data_dictionary[-1][1:4] == (5, "rank_by_relative_difference", "bigint")
    assert len({(row[0], row[-1]) for row in data_dictionary}) == 17
    assert (
        collect_sorted_rows(jobs.model_catalog(spark, rival_deliveries, warehouse))
        == data_dictionary
    )
