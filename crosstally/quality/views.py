"""Data quality views: seven reconciliation checks, two unit consistency checks and a summary scoreboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crosstally import codes
from crosstally.functions.sql_text import in_sql
from crosstally.quality.reconciliation import CHECKS, failures_sql, view_sql
from crosstally.storage.warehouse import Layer
from crosstally.workspace import Workspace

UNIT_CHECKS = {"cw_source_unit_test": "cw_data", "fao_source_unit_test": "fao_data"}
SCOREBOARD = "data_quality_master"

# Exclude fao_ipcc_test_1 from the scoreboard to avoid double-counting the failures of fao_ipcc_test_1_2.
SCORED_CHECKS = (*(name for name in CHECKS if name != "fao_ipcc_test_1"), *UNIT_CHECKS)


def unit_check_sql(table: str) -> str:
    """Build SQL that checks a table uses at most one unit. Comparing min and max avoids shuffling distinct values."""
    return f"SELECT if(min(unit) <> max(unit), '{codes.NOT_OK}', '{codes.OK}') AS status FROM {{{table}}}"


def scoreboard_sql(check_names: Sequence[str] = SCORED_CHECKS) -> str:
    """Build SQL that counts the failures of each named check, scanning each fact table at most twice."""
    reconciliations = [
        CHECKS[name] for name in dict.fromkeys(check_names) if name not in UNIT_CHECKS
    ]
    failure_queries = []
    for unit_check, table in UNIT_CHECKS.items():
        if checks := [
            check for check in reconciliations if f"{{{table}}}" in check.figures
        ]:
            failure_queries.append(
                failures_sql(
                    table, checks, unit_check if unit_check in check_names else None
                )
            )
        elif unit_check in check_names:
            failures_expr = f"bigint(status = '{codes.NOT_OK}') AS failures"
            failure_queries.append(
                f"SELECT '{unit_check}' AS check_name, {failures_expr} FROM ({unit_check_sql(table)})"
            )
    suffix_expr = f"if({in_sql('check_name', UNIT_CHECKS)}, ' (1 = very bad)', '')"
    return f"""
        SELECT concat('Result of ', check_name, ' model', {suffix_expr}) AS test_name,
            coalesce(failures, 0) AS not_ok_statuses
        FROM ({" UNION ALL ".join(failure_queries)})"""


VIEWS = {
    **{name: view_sql(check) for name, check in CHECKS.items()},
    **{name: unit_check_sql(table) for name, table in UNIT_CHECKS.items()},
    SCOREBOARD: scoreboard_sql(),
}


def publish(workspace: Workspace, name: str) -> DataFrame:
    """Create or replace one of the :data:`VIEWS` in the data quality namespace."""
    return workspace.publish_view(Layer.QUALITY, name, VIEWS[name])
