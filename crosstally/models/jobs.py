"""Jobs that rebuild a single model's table from the fact tables. ``model_build`` rebuilds all models."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.models import core, staging
from crosstally.storage.warehouse import Layer, Warehouse
from crosstally.workspace import Workspace


def stg_cw_ipcc_level_1(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the CW category totals mapped to the shared category codes."""
    workspace = Workspace(spark, data_dir, warehouse)
    totals = staging.get_cw_totals(workspace["cw_data"], workspace["cw_items"])
    return workspace.warehouse.publish_table(
        Layer.STAGING, "stg_cw_ipcc_level_1", totals
    )


def stg_fao_ipcc_level_1(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the FAO category totals mapped to the shared category and country codes."""
    workspace = Workspace(spark, data_dir, warehouse)
    totals = staging.get_fao_totals(
        workspace["fao_data"], workspace["fao_items"], workspace["countries"]
    )
    return workspace.warehouse.publish_table(
        Layer.STAGING, "stg_fao_ipcc_level_1", totals
    )


def stg_datasets_comparison_granular(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish both sources' category totals in megatons, joined on country, category and year."""
    workspace = Workspace(spark, data_dir, warehouse)
    joined_totals = staging.join_totals(*staging.get_source_totals(workspace))
    return workspace.warehouse.publish_table(
        Layer.STAGING, "stg_datasets_comparison_granular", joined_totals
    )


def stg_datasets_comparison_aggregated(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish both sources' totals per country and year, summed over the categories they share."""
    workspace = Workspace(spark, data_dir, warehouse)
    yearly_totals = staging.yearly_totals(*staging.get_source_totals(workspace))
    return workspace.warehouse.publish_table(
        Layer.STAGING, "stg_datasets_comparison_aggregated", yearly_totals
    )


def datasets_comparison_granular(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the difference between the sources per country, category and year, with its running total."""
    workspace = Workspace(spark, data_dir, warehouse)
    comparison = core.build_granular_comparison(
        stg_datasets_comparison_granular(spark, data_dir, workspace.warehouse)
    )
    return workspace.warehouse.publish_table(
        Layer.CORE, "datasets_comparison_granular", comparison
    )


def datasets_comparison(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the main comparison per country and year: difference, running total, moving average and YoY changes."""
    workspace = Workspace(spark, data_dir, warehouse)
    comparison = core.build_yearly_comparison(
        staging.yearly_totals(*staging.get_source_totals(workspace))
    )
    return workspace.warehouse.publish_table(
        Layer.CORE, "datasets_comparison", comparison
    )


def datasets_comparison_overview(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the difference per country, ranked by average relative difference."""
    workspace = Workspace(spark, data_dir, warehouse)
    ranked = core.build_overview(
        core.with_differences(
            staging.yearly_totals(*staging.get_source_totals(workspace))
        )
    )
    return workspace.warehouse.publish_table(
        Layer.CORE, "datasets_comparison_overview", ranked
    )
