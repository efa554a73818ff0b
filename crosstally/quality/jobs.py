"""Jobs that publish a data quality view or run an audit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crosstally import codes
from crosstally.loads import cw, fao
from crosstally.quality import (
    consistency,
    diagnosis,
    failures,
    integrity,
    mappings,
    plausibility,
    reconciliation,
    views,
)
from crosstally.storage.warehouse import Layer, Warehouse
from crosstally.workspace import Workspace


def cw_ipcc_test_1(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that each CW category total equals the sum of its level-2 sectors."""
    return views.publish(Workspace(spark, data_dir, warehouse), "cw_ipcc_test_1")


def cw_ipcc_test_2(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that the CW grand total equals the sum of the category totals."""
    return views.publish(Workspace(spark, data_dir, warehouse), "cw_ipcc_test_2")


def fao_ipcc_test_1(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that the FAO totals for agriculture and land use equal the sums of their items."""
    return views.publish(Workspace(spark, data_dir, warehouse), "fao_ipcc_test_1")


def fao_ipcc_test_1_2(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    category: str = codes.AGRICULTURE,
    tolerance: float = codes.TOLERANCE,
) -> DataFrame:
    """Check that the FAO total for ``category`` equals the sum of its items."""
    check = reconciliation.build_fao_sector_check("fao_ipcc_test_1_2", category)
    workspace = Workspace(spark, data_dir, warehouse)
    return workspace.publish_view(
        Layer.QUALITY, check.name, reconciliation.view_sql(check, tolerance)
    )


def fao_ipcc_test_2(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that the FAO total of all sectors equals the category totals plus other emissions."""
    return views.publish(Workspace(spark, data_dir, warehouse), "fao_ipcc_test_2")


def fao_fao_test_1(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that the total of each stage of the food system equals the sum of its items."""
    return views.publish(Workspace(spark, data_dir, warehouse), "fao_fao_test_1")


def fao_fao_test_2(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that the agrifood systems total equals the sum of its stages."""
    return views.publish(Workspace(spark, data_dir, warehouse), "fao_fao_test_2")


def cw_source_unit_test(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that the whole CW table uses one unit."""
    return views.publish(Workspace(spark, data_dir, warehouse), "cw_source_unit_test")


def fao_source_unit_test(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that the whole FAO table uses one unit."""
    return views.publish(Workspace(spark, data_dir, warehouse), "fao_source_unit_test")


def data_quality_master(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    checks: Sequence[str] = views.SCORED_CHECKS,
) -> DataFrame:
    """Publish the data quality scoreboard, with a failure count for each check in ``checks``."""
    workspace = Workspace(spark, data_dir, warehouse)
    return workspace.publish_view(
        Layer.QUALITY, views.SCOREBOARD, views.scoreboard_sql(checks)
    )


def reconciliation_error_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarize each reconciliation's failures: count, magnitude, and the number caused by missing values."""
    return failures.summarize_errors(
        failures.run_reconciliations(Workspace(spark, data_dir, warehouse))
    )


def failed_checks_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    seed: int = 0,
    size: int = 5,
) -> DataFrame:
    """Return a reproducible random sample of each reconciliation's failing rows for manual review."""
    return failures.sample(
        failures.run_reconciliations(Workspace(spark, data_dir, warehouse)), size, seed
    )


def reconciliation_failure_diagnosis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Trace each reconciliation failure to missing, duplicate, stale or incorrectly mapped items."""
    return diagnosis.diagnose_failures(Workspace(spark, data_dir, warehouse))


def orphan_components(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return component groups that have no total, which every reconciliation silently drops."""
    return consistency.orphan_components(Workspace(spark, data_dir, warehouse))


def level_interchange(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check whether a country's yearly total changes when category totals are replaced by their components."""
    return consistency.level_interchange(Workspace(spark, data_dir, warehouse))


def remainder_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that the energy, industry and waste totals equal their components plus the stored remainders."""
    return consistency.audit_remainders(
        Workspace(spark, data_dir, warehouse)["fao_data"]
    )


def retail_split_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that the two derived food retail items sum to the published total."""
    return consistency.retail_split_check(
        Workspace(spark, data_dir, warehouse)["fao_data"]
    )


def unmatched_codes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return codes in fact and dimension tables that are missing from their parent dimension, with row counts."""
    return integrity.unmatched_codes(Workspace(spark, data_dir, warehouse))


def stored_repeated_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return duplicate merge keys, which inflate sums and comparisons."""
    workspace = Workspace(spark, data_dir, warehouse)
    cw_duplicates = integrity.find_duplicate_keys(workspace["cw_data"], cw.MERGE_RULE)
    return cw_duplicates.unionByName(
        integrity.find_duplicate_keys(workspace["fao_data"], fao.MERGE_RULE)
    )


def stored_null_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count nulls per column in both fact tables, flagging required columns that contain any."""
    workspace = Workspace(spark, data_dir, warehouse)
    cw_profile = integrity.profile_nulls(workspace["cw_data"], cw.MERGE_RULE)
    return cw_profile.unionByName(
        integrity.profile_nulls(workspace["fao_data"], fao.MERGE_RULE)
    )


def dimension_mapping_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return dimension mappings that cause the models to double-count or drop values, with affected row counts."""
    return mappings.find_mapping_defects(Workspace(spark, data_dir, warehouse))


def series_spikes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    factor: float = 10.0,
) -> DataFrame:
    """Return values over ``factor`` times larger or smaller than both neighbours, e.g. because of a unit error."""
    workspace = Workspace(spark, data_dir, warehouse)
    cw_spikes = plausibility.find_spikes(workspace["cw_data"], cw.MERGE_RULE, factor)
    return cw_spikes.unionByName(
        plausibility.find_spikes(workspace["fao_data"], fao.MERGE_RULE, factor)
    )


def source_freshness(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report data freshness per source and country to identify which need a new request or export."""
    workspace = Workspace(spark, data_dir, warehouse)
    return plausibility.compute_freshness(
        workspace["cw_data"], workspace["fao_data"], workspace["countries"]
    )
