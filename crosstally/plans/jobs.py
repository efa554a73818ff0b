"""Jobs that orchestrate multi-step pipelines."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.loads.jobs import fao_transform
from crosstally.models import core
from crosstally.models.jobs import datasets_comparison
from crosstally.plans import build, incremental, refresh
from crosstally.quality.column_tests import run_column_tests
from crosstally.session import run_concurrently
from crosstally.storage.warehouse import Layer, Warehouse
from crosstally.workspace import Workspace


def model_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and publish all 17 staging, core and data quality models, and list them with their sizes."""
    return build.build_inventory(
        spark, build.build_models(Workspace(spark, data_dir, warehouse))
    )


def model_schema_tests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the comparison and its overview, and run their column tests. Raises ``ColumnTestFailure`` if one fails."""
    workspace = Workspace(spark, data_dir, warehouse)
    return run_column_tests(workspace, _build_comparison_models(workspace))


def model_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the comparison and its overview with their descriptions, and return the published data dictionary."""
    workspace = Workspace(spark, data_dir, warehouse)
    return build.build_data_dictionary(
        workspace.warehouse, _build_comparison_models(workspace)
    )


def full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run both loads, the model build and the column tests, and return the new yearly comparison."""
    return refresh.refresh_all(Workspace(spark, data_dir, warehouse))[
        "datasets_comparison"
    ].rows


def revision_rank_shift(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Preview how pending data from both sources would change each country's average difference and rank."""
    return refresh.preview_rank_changes(Workspace(spark, data_dir, warehouse))


def comparison_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    runs: int = 2,
) -> DataFrame:
    """Merge the archive in ``runs`` batches, recomputing the comparison only for the countries each batch affects."""
    workspace = Workspace(spark, data_dir, warehouse)
    comparison, staged_df = run_concurrently(
        spark,
        lambda: incremental.IncrementalComparison(workspace),
        lambda: fao_transform(spark, data_dir, workspace.warehouse),
    )
    for batch_df in incremental.split_by_upload_time(staged_df, runs):
        comparison.merge(batch_df)
    return comparison.table.read()


def _build_comparison_models(workspace: Workspace) -> dict[str, DataFrame]:
    comparison = datasets_comparison(
        workspace.spark, workspace.data_dir, workspace.warehouse
    )
    overview = workspace.warehouse.publish_table(
        Layer.CORE, "datasets_comparison_overview", core.build_overview(comparison)
    )
    return {"datasets_comparison": comparison, "datasets_comparison_overview": overview}
