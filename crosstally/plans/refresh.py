"""Full refresh and dry-run preview of the comparison, starting from both sources' raw data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.loads import cw, fao
from crosstally.models import core, staging
from crosstally.operators.merge import merge_rows
from crosstally.plans.build import Model, build_models
from crosstally.quality.column_tests import run_column_tests
from crosstally.session import run_concurrently
from crosstally.workspace import Workspace


def refresh_all(workspace: Workspace) -> dict[str, Model]:
    """Run both loads, then build and test all models. Steps are idempotent, so an interrupted run is safe to retry."""
    run_concurrently(
        workspace.spark,
        lambda: cw.load(workspace, workspace["cw_requests"], workspace["cw_pages"]),
        lambda: fao.load(workspace, fao.read_lines(workspace["fao_uploads"])),
    )
    models = build_models(workspace)
    run_column_tests(workspace, {name: model.rows for name, model in models.items()})
    return models


def preview_rank_changes(workspace: Workspace) -> DataFrame:
    """Return each country's average difference and rank before and after the pending loads. No table is modified."""

    def rank_countries(
        cw_data: DataFrame, fao_data: DataFrame, suffix: str
    ) -> DataFrame:
        yearly_totals = staging.yearly_totals(
            staging.get_cw_totals(cw_data, workspace["cw_items"]),
            staging.get_fao_totals(
                fao_data, workspace["fao_items"], workspace["countries"]
            ),
        )
        return core.build_overview(core.with_differences(yearly_totals)).select(
            "country_code",
            F.col("avg_relative_difference").alias(f"avg_{suffix}"),
            F.col("rank_by_relative_difference").alias(f"rank_{suffix}"),
        )

    def preview_cw_merge() -> DataFrame:
        return merge_rows(
            workspace["cw_data"],
            cw.get_accepted_rows(workspace["cw_requests"], workspace["cw_pages"]),
            cw.MERGE_RULE,
        )

    def preview_fao_merge() -> DataFrame:
        """Merge only the category totals being compared. Filtering first is safe because the item is in the merge key."""
        total_items = staging.filter_category_totals(workspace["fao_items"])
        source_df = fao.transform(fao.read_lines(workspace["fao_uploads"])).rows()
        target_df, source_df = (
            df.join(total_items, "item_code", "left_semi")
            for df in (workspace["fao_data"], source_df)
        )
        return merge_rows(target_df, source_df, fao.MERGE_RULE)

    before_df, cw_data, fao_data = run_concurrently(
        workspace.spark,
        lambda: rank_countries(workspace["cw_data"], workspace["fao_data"], "before"),
        preview_cw_merge,
        preview_fao_merge,
    )
    after_df = rank_countries(cw_data, fao_data, "after")
    return before_df.join(after_df, "country_code", "full").select(
        *("country_code", "avg_before", "avg_after", "rank_before", "rank_after"),
        (F.col("rank_before") - F.col("rank_after")).alias("places_gained"),
    )
