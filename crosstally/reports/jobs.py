"""Jobs that compute reports from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.models import core, staging
from crosstally.reports import archive, comparison, composition, drill_down
from crosstally.storage.warehouse import Layer, Warehouse
from crosstally.workspace import Workspace


def top_five_positive_differences(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the five countries with the largest positive mean relative difference of CW over FAO."""
    yearly_totals = staging.yearly_totals(
        *staging.get_source_totals(Workspace(spark, data_dir, warehouse))
    )
    return comparison.find_top_positive_differences(
        core.with_differences(yearly_totals), places=5
    )


def world_yearly_comparison(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate both sources by year across all compared countries."""
    yearly_totals = staging.yearly_totals(
        *staging.get_source_totals(Workspace(spark, data_dir, warehouse))
    )
    return comparison.aggregate_world_by_year(core.with_differences(yearly_totals))


def lasting_differences(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    least_ratio: float = 0.05,
    least_years: int = 3,
) -> DataFrame:
    """Find runs of consecutive years in which one source is clearly higher, which suggests bias rather than noise."""
    yearly_totals = staging.yearly_totals(
        *staging.get_source_totals(Workspace(spark, data_dir, warehouse))
    )
    return comparison.lasting_differences(
        core.with_differences(yearly_totals), least_ratio, least_years
    )


def reported_progress(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report whether each country's emissions decreased over the compared years in both sources, one or neither."""
    return comparison.compute_emission_trends(
        staging.yearly_totals(
            *staging.get_source_totals(Workspace(spark, data_dir, warehouse))
        )
    )


def difference_by_category(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Break down each country's difference between the sources by category."""
    return comparison.difference_by_category(
        *staging.get_source_totals(Workspace(spark, data_dir, warehouse))
    )


def granular_difference_rank(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank every country, category and year by relative difference across the whole dataset."""
    pairs = staging.join_totals(
        *staging.get_source_totals(Workspace(spark, data_dir, warehouse))
    )
    return comparison.rank_granular_differences(pairs)


def source_side_by_side(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return both sources' category totals side by side, including unmatched rows that the comparison drops."""
    return comparison.outer_join_sources(
        *staging.get_source_totals(Workspace(spark, data_dir, warehouse))
    )


def comparison_year_gaps(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find gaps in each country's compared years, which make changes and averages span more years than expected."""
    return comparison.find_year_gaps(
        *staging.get_source_totals(Workspace(spark, data_dir, warehouse))
    )


def agrifood_share(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the agrifood share of total emissions per country and year."""
    workspace = Workspace(spark, data_dir, warehouse)
    return composition.agrifood_share(workspace["fao_data"], workspace["countries"])


def world_agrifood_share(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the agrifood share of total emissions per year across all countries."""
    return composition.world_agrifood_share(agrifood_share(spark, data_dir, warehouse))


def agrifood_subcategories(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each country's agrifood emissions and shares by food system stage."""
    workspace = Workspace(spark, data_dir, warehouse)
    return composition.agrifood_subcategories(
        workspace["fao_data"],
        workspace["fao_items"],
        workspace["fao_categories"],
        workspace["countries"],
    )


def sector_shares(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the share of world emissions from agriculture and each other sector, per source and year."""
    workspace = Workspace(spark, data_dir, warehouse)
    return composition.sector_shares(
        *staging.get_source_totals(workspace), workspace["countries"]
    )


def key_items(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    coverage: float = 0.95,
) -> DataFrame:
    """Find the top items making up ``coverage`` of each country's latest emissions, to prioritize checks and reductions."""
    workspace = Workspace(spark, data_dir, warehouse)
    return composition.key_items(
        workspace["fao_data"], workspace["fao_items"], workspace["countries"], coverage
    )


def hierarchy_crosstab(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cross-tabulate yearly emissions by IPCC sector and food system stage."""
    workspace = Workspace(spark, data_dir, warehouse)
    return composition.hierarchy_crosstab(
        workspace["fao_data"], workspace["fao_items"], workspace["countries"]
    )


def cw_drill_down(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Break down each CW category total into its level-2 sectors, with their shares and ranks by value."""
    workspace = Workspace(spark, data_dir, warehouse)
    return drill_down.cw_drill_down(workspace["cw_data"], workspace["cw_items"])


def fao_drill_down(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Break down each FAO category total into its level-2 items, including calculated remainders."""
    workspace = Workspace(spark, data_dir, warehouse)
    return drill_down.fao_drill_down(
        workspace["fao_data"], workspace["fao_items"], workspace["countries"]
    )


def fao_item_bootstrap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a draft item dimension from the items in the exports, flagging those that are still unmapped."""
    workspace = Workspace(spark, data_dir, warehouse)
    draft = archive.draft_item_dimension(workspace["fao_rows"], workspace["fao_items"])
    return workspace.warehouse.publish_table(Layer.SOURCES, "fao_item_dim_draft", draft)


def item_coverage_estimate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the number of distinct areas and area-years per item, to identify gaps in country reporting."""
    return archive.estimate_item_coverage(
        Workspace(spark, data_dir, warehouse)["fao_rows"]
    )


def most_delivered_areas(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    least_percent: float = 1,
) -> DataFrame:
    """Find the areas that dominate the export archive because they are delivered repeatedly."""
    return archive.find_dominant_areas(
        Workspace(spark, data_dir, warehouse)["fao_rows"], least_percent
    )
