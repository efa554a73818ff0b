"""Test reconciliation checks, failure diagnosis and column tests using worked examples."""

from collections import Counter

import pytest

from crosstally.quality import jobs
from crosstally.quality.column_tests import ColumnTestFailure, run_column_tests
from crosstally.storage.warehouse import Layer
from crosstally.workspace import Workspace
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_same_rows, run_statement
from tests.making import day, create_df, collect_sorted_rows, write_tables

TOTAL, PART, OTHER_PART, OUTSIDER = 1, 2, 3, 4


def write_farming_tables(data_dir, records, category="A"):
    """Write synthetic FAO tables for one country from (year, item, value[, load_day]) tuples."""

    def make_fao_row(year, item, value, load_day=5):
        return 1, item, year, "kt", value, None, None, day(load_day)

    return write_tables(
        data_dir,
        fao_data=[make_fao_row(*record) for record in records],
        fao_items=[
            (TOTAL, None, category, 1),
            (PART, None, category, 2),
            (OTHER_PART, None, category, 2),
        ],
        ipcc_categories=[(category,)],
        countries=[(1, "AAA")],
    )


def test_difference_is_rounded_before_tolerance_check(spark, data_dir):
    cases = {
        1: (10.0, 9.98),
        2: (10.0, 9.9751),
        3: (10.0, 9.975),
        4: (10.0, 10.025),
        5: (None, 9.98),
        6: (10.0, None),
    }
    records = [
        (year, item, value)
        for year in cases
        for item, value in zip((TOTAL, PART), cases[year], strict=True)
    ]
    result_df = jobs.fao_ipcc_test_1(
        spark,
        write_farming_tables(data_dir, [*records, (7, TOTAL, 1.0), (8, PART, 1.0)]),
    )
    assert collect_sorted_rows(result_df, "year", "values_difference", "status") == [
        (1, 0.02, "OK"),
        (2, 0.02, "OK"),
        (3, 0.03, "NOT OK"),
        (4, -0.03, "NOT OK"),
        (5, None, "NOT OK"),
        (6, None, "NOT OK"),
        (7, None, "NOT OK"),
    ]


def test_persistent_view_uses_category_and_tolerance_parameters(
    spark, data_dir, warehouse
):
    category = "it's {odd}\\"
    write_farming_tables(data_dir, [(2020, TOTAL, 10.0), (2020, PART, 9.5)], category)
    assert jobs.fao_ipcc_test_1_2(spark, data_dir, warehouse).isEmpty()

    jobs.fao_ipcc_test_1_2(spark, data_dir, warehouse, category=category, tolerance=0.5)
    view = warehouse.catalog_name(Layer.QUALITY, "fao_ipcc_test_1_2")
    assert spark.catalog.getTable(view).tableType == "VIEW"
    assert collect_sorted_rows(
        spark.newSession().table(view), "ipcc_category_code", "status"
    ) == [(category, "OK")]


def test_quality_summary_lists_selected_checks(spark, data_dir):
    write_farming_tables(data_dir, [(2020, TOTAL, 10.0), (2020, TOTAL, 10.0)])
    assert collect_sorted_rows(
        jobs.data_quality_master(
            spark, data_dir, checks=["fao_ipcc_test_1", "cw_source_unit_test"]
        )
    ) == [
        ("Result of cw_source_unit_test model (1 = very bad)", 0),
        ("Result of fao_ipcc_test_1 model", 2),
    ]


def collect_top_findings(spark, data_dir, records_by_year):
    write_farming_tables(
        data_dir,
        [
            (year, *record)
            for year in records_by_year
            for record in records_by_year[year]
        ],
    )
    top_findings_df = jobs.reconciliation_failure_diagnosis(spark, data_dir).filter(
        "check_name = 'fao_ipcc_test_1' AND finding = 1"
    )
    return collect_sorted_rows(
        top_findings_df, "year", "cause", "item", "amount", "closes_gap"
    )


def test_diagnosis_ranks_injected_fault_first(spark, data_dir):
    records_by_year = {
        1: [(TOTAL, 10.0), (PART, 7.0), (OTHER_PART, 3.0)],
        2: [(TOTAL, None), (PART, 7.0), (OTHER_PART, 3.0)],
        3: [(TOTAL, 10.0), (PART, 7.0)],
        4: [(TOTAL, 10.0), (PART, 7.0), (OTHER_PART, None)],
        5: [(TOTAL, 10.0), (PART, 7.0), (PART, 8.0), (OTHER_PART, 3.0)],
        6: [(TOTAL, 10.0), (TOTAL, 12.0), (PART, 7.0), (OTHER_PART, 3.0)],
        7: [(TOTAL, 11.0), (PART, 7.0, 1), (OTHER_PART, 3.0)],
        8: [(TOTAL, 11.0, 1), (PART, 7.0), (OTHER_PART, 3.0)],
        9: [(TOTAL, 6.5), (PART, 7.0)],
        10: [(TOTAL, 14.5), (PART, 7.0), (OTHER_PART, 3.0), (OUTSIDER, 4.5)],
        11: [(TOTAL, 11.0), (PART, 7.0), (OTHER_PART, 3.0), (OUTSIDER, 4.5)],
    }
    assert collect_top_findings(spark, data_dir, records_by_year) == [
        (2, "missing_total", "1", None, False),
        (3, "missing_component", "3", 3.0, True),
        (4, "missing_component", "3", 3.0, True),
        (5, "repeated_component", "2", -8.0, True),
        (6, "repeated_total", "1", 2.0, True),
        (7, "stale_component", "2", None, False),
        (8, "stale_total", "1", None, False),
        (9, "total_disagrees", None, None, False),
        (10, "total_disagrees", None, None, False),
        (11, "total_disagrees", None, None, False),
    ]


@pytest.mark.parametrize(
    ("item", "sign", "cause"),
    [(OUTSIDER, 1, "unmapped_item"), (OTHER_PART, -1, "surplus_component")],
)
def test_diagnosis_detects_mapping_error_consistent_across_years(
    spark, data_dir, item, sign, cause
):
    records_by_year = {
        year: [(TOTAL, 7.0 + max(sign, 0) * year), (PART, 7.0), (item, float(year))]
        for year in (1, 2, 3)
    }
    assert collect_top_findings(spark, data_dir, records_by_year) == [
        (year, cause, str(item), sign * year, True) for year in records_by_year
    ]


@pytest.fixture(scope="module")
def failing_rows(awkward_dir):
    rows = run_statement("reconciliation_rows", awkward_dir).to_pylist()
    return [tuple(row.values())[:5] for row in rows if row["status"] == "NOT OK"]


def test_diagnosis_covers_every_failing_row(spark, awkward_dir, failing_rows):
    top_findings_df = jobs.reconciliation_failure_diagnosis(spark, awkward_dir).filter(
        "finding = 1"
    )
    diagnosed_counts_df = top_findings_df.groupBy(
        "check_name", "country_code", "year", "total_value"
    ).sum("failing_rows")
    assert {
        row[:4]: row[4] for row in collect_sorted_rows(diagnosed_counts_df)
    } == Counter(row[:4] for row in failing_rows)


def test_sample_contains_five_failing_rows_per_check(spark, awkward_dir, failing_rows):
    sampled_rows = collect_sorted_rows(
        jobs.failed_checks_sample(spark, awkward_dir, seed=7)
    )
    failure_counts = sorted(Counter(row[0] for row in failing_rows).items())
    assert [row[:3] for row in sampled_rows] == [
        (name, draw, count) for name, count in failure_counts for draw in range(1, 6)
    ]
    assert Counter((row[0], *row[3:6]) for row in sampled_rows) <= Counter(
        row[:4] for row in failing_rows
    )


def test_column_test_failure_is_published_and_raised(spark, data_dir, warehouse):
    workspace = Workspace(
        spark,
        write_tables(data_dir, countries=[(1, "AAA"), (2, "AAA"), (3, None)]),
        warehouse,
    )
    comparison_df = create_df(
        spark,
        "country_code string, year long",
        [("AAA", 1), ("aaa", 1), ("aaa", 2), (None, 1)],
    )
    models = {
        "datasets_comparison": comparison_df,
        "datasets_comparison_overview": comparison_df.limit(0),
    }
    with pytest.raises(
        ColumnTestFailure,
        match=r"relationships on datasets_comparison\.country_code: 2 row",
    ):
        run_column_tests(workspace, models)
    assert collect_sorted_rows(
        warehouse.table(Layer.QUALITY, "column_test_results").read()
    ) == [
        ("datasets_comparison", "country_code", "not_null", 4, 1, False),
        ("datasets_comparison", "country_code", "relationships", 4, 2, False),
        ("datasets_comparison", "year", "not_null", 4, 0, True),
        ("datasets_comparison_overview", "country_code", "not_null", 0, 0, True),
        ("datasets_comparison_overview", "country_code", "relationships", 0, 0, True),
    ]


def test_sample_is_independent_of_row_order(spark, awkward_dir, data_dir):
    write_tables(
        data_dir,
        **{name: rows[::-1] for name, rows in make_edge_case_tables(seed=1).items()}
    )
    assert_same_rows(
        jobs.failed_checks_sample(spark, data_dir),
        jobs.failed_checks_sample(spark, awkward_dir),
    )
