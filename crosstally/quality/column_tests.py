"""Declarative column tests for built models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from crosstally.storage.warehouse import Layer
from crosstally.workspace import Workspace


@dataclass(frozen=True)
class ColumnTest:
    """A not-null test, or a referential integrity test if a ``parent`` table and column are given."""

    model: str
    column: str
    parent: tuple[str, str] | None = None


_COUNTRY_CODES = ("countries", "iso_alpha3_code")
CORE_MODEL_TESTS = (
    ColumnTest("datasets_comparison", "country_code"),
    ColumnTest("datasets_comparison", "country_code", _COUNTRY_CODES),
    ColumnTest("datasets_comparison", "year"),
    ColumnTest("datasets_comparison_overview", "country_code"),
    ColumnTest("datasets_comparison_overview", "country_code", _COUNTRY_CODES),
)


class ColumnTestFailure(Exception):
    """Raised when at least one column test fails. ``failed`` holds the result row of each failed test."""

    def __init__(self, failed_tests: Sequence[Row]):
        super().__init__(
            "; ".join(
                f"{r.test} on {r.model}.{r.column_name}: {r.failures} row(s)"
                for r in failed_tests
            )
        )
        self.failed = failed_tests


def run_column_tests(
    workspace: Workspace,
    models: Mapping[str, DataFrame],
    tests: Sequence[ColumnTest] = CORE_MODEL_TESTS,
) -> DataFrame:
    """Publish and return one result row per test. Raises :class:`ColumnTestFailure` after publishing if any failed."""
    results = reduce(
        DataFrame.unionByName,
        (_result(workspace, models[test.model], test) for test in tests),
    )
    published_df = workspace.warehouse.publish_table(
        Layer.QUALITY, "column_test_results", results
    )
    if failed_tests := published_df.filter(~F.col("passed")).collect():
        raise ColumnTestFailure(failed_tests)
    return published_df


def _result(workspace: Workspace, model_df: DataFrame, test: ColumnTest) -> DataFrame:
    if test.parent is None:
        checked_df = model_df.select(
            F.isnull(test.column).alias("offends"), F.lit(1).alias("count")
        )
    else:
        parent_table, parent_column = test.parent
        parent_keys = (
            workspace[parent_table]
            .select(F.col(parent_column).alias("listed"))
            .distinct()
        )
        checked_df = (
            model_df.groupBy(test.column)
            .count()
            .join(parent_keys, F.col(test.column) == F.col("listed"), "left")
        )
        checked_df = checked_df.withColumn(
            "offends", F.isnotnull(test.column) & F.isnull("listed")
        )
    failure_count = F.zeroifnull(F.sum(F.when(F.col("offends"), F.col("count"))))
    return checked_df.agg(
        F.lit(test.model).alias("model"),
        F.lit(test.column).alias("column_name"),
        F.lit("relationships" if test.parent else "not_null").alias("test"),
        F.zeroifnull(F.sum("count")).alias("rows_checked"),
        failure_count.alias("failures"),
        (failure_count == 0).alias("passed"),
    )
