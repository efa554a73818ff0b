"""Item-level root cause analysis of reconciliation failures.

``missing_total``       the total has no value
``missing_component``   a component has no value this year; it is estimated by its mean over the area's other years
``repeated_total``      the total has duplicate rows with conflicting values
``repeated_component``  a component has duplicate rows, so it is counted more than once
``stale_total``         the total was loaded before one of its components
``stale_component``     a component was loaded before the total
``surplus_component``   the values reconcile without this component, so it may be mapped to the wrong category
``unmapped_item``       the values reconcile when this item is included, so its mapping may be missing
``no_components``       the area reports none of the components in any year
``total_disagrees``     no finding reduces the difference; the source's total does not equal the sum of its components

Small values often match a difference by chance. Mappings apply to all years, so a mapping error is reported only if
the item matches in most of the years for which the area reports it. When a check combines areas that share a country
code, their values appear as duplicates.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.functions.sql_text import gap_sql
from crosstally.operators.joins import join_null_safe
from crosstally.operators.year_masks import distinct_years, year_block
from crosstally.quality.failures import run_reconciliations
from crosstally.quality.reconciliation import CHECKS, group_checks_by_source, roles_sql
from crosstally.session import run_concurrently
from crosstally.storage.scratch import materialize
from crosstally.workspace import Workspace

_FAILURE_COLUMNS = [
    "check_name",
    "place",
    "country_code",
    "year",
    "category",
    "total_value",
    "values_difference",
]
_FINDING_COLUMNS = [*_FAILURE_COLUMNS, "failing_rows", "cause", "item", "amount"]
_PLACE_ITEM_KEYS = ["scope", "place", "item"]
_PLACE_YEAR_KEYS = ["scope", "place", "year"]


def diagnose_failures(workspace: Workspace) -> DataFrame:
    """Return one row per failure and finding. Identical failing rows are deduplicated and counted.

    ``amount`` is the part of the difference that the finding explains, if it can be quantified. ``finding`` ranks a
    failure's findings from 1, the best explanation first.
    """
    facts, roles = _load_check_inputs(workspace)
    failed_df = run_reconciliations(workspace).filter(F.col("status") == codes.NOT_OK)
    failures, roles, history = run_concurrently(
        workspace.spark,
        lambda: materialize(
            failed_df.groupBy(_FAILURE_COLUMNS).agg(
                F.count("*").alias("failing_rows"), _scope_id().alias("scope")
            )
        ),
        lambda: materialize(roles),
        lambda: materialize(_summarize_item_history(facts)),
    )
    items = materialize(_aggregate_failing_year_items(facts, failures))
    inputs = failures, roles, items, history
    return _rank_findings(
        _find_item_defects(*inputs).unionByName(_find_mapping_errors(*inputs)), failures
    )


def _scope_id() -> Column:
    """Return the index of the source query that each row's check reads from."""
    scopes = enumerate(group_checks_by_source(CHECKS.values()).values())
    return F.coalesce(
        *(
            F.when(F.col("check_name").isin([c.name for c in checks]), scope)
            for scope, checks in scopes
        )
    )


def _load_check_inputs(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Load facts and roles for all checks, casting ``place`` and ``item`` to string so both sources can be unioned."""
    fact_dfs, role_dfs = [], []
    item = F.col("item").cast("string")
    for scope, (facts_sql, checks) in enumerate(
        group_checks_by_source(CHECKS.values()).items()
    ):
        key_columns = {
            "scope": F.lit(scope),
            "place": F.col("place").cast("string"),
            "item": item,
        }
        fact_dfs.append(workspace.sql(facts_sql).withColumns(key_columns))
        role_dfs.append(
            workspace.sql(roles_sql(checks)).select(
                "check_name", "category", item.alias("item"), "is_total"
            )
        )
    return reduce(DataFrame.unionByName, fact_dfs), reduce(
        DataFrame.unionByName, role_dfs
    )


def _summarize_item_history(facts: DataFrame) -> DataFrame:
    """Return the mean value and the number of years with a non-null value for each area and item."""
    return (
        facts.filter(F.isnotnull("value"))
        .groupBy(*_PLACE_ITEM_KEYS, year_block())
        .agg(
            F.sum("value").alias("sum"),
            F.count("*").alias("rows"),
            distinct_years().alias("years"),
        )
        .groupBy(_PLACE_ITEM_KEYS)
        .agg(
            (F.sum("sum") / F.sum("rows")).alias("usual_value"),
            F.sum("years").alias("reported_years"),
        )
    )


def _aggregate_failing_year_items(facts: DataFrame, failures: DataFrame) -> DataFrame:
    return (
        join_null_safe(
            facts,
            failures.select(_PLACE_YEAR_KEYS).distinct(),
            _PLACE_YEAR_KEYS,
            "left_semi",
        )
        .groupBy(*_PLACE_YEAR_KEYS, "item")
        .agg(
            F.count("value").alias("copies"),
            F.sum("value").alias("value"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.max("upload_timestamp_utc").alias("loaded_at"),
        )
    )


def _find_item_defects(
    failures: DataFrame, roles: DataFrame, items: DataFrame, history: DataFrame
) -> DataFrame:
    """Find missing, duplicate or stale totals and components for each failure."""
    check_items = join_null_safe(failures, roles, ["check_name", "category"])
    check_items = join_null_safe(
        check_items, items, [*_PLACE_YEAR_KEYS, "item"], "left"
    )
    check_items = join_null_safe(check_items, history, _PLACE_ITEM_KEYS, "left")

    is_total, diff, value, loaded_at = map(
        F.col, ("is_total", "values_difference", "value", "loaded_at")
    )
    min_value, max_value, total = map(F.col, ("low", "high", "total_value"))

    def get_latest_load_time(condition: Column) -> Column:
        return F.max(F.when(condition, loaded_at)).over(
            Window.partitionBy(_FAILURE_COLUMNS)
        )

    def pick_closest_to_diff(left: Column, right: Column) -> Column:
        return F.when(F.abs(diff - left) <= F.abs(diff - right), left).otherwise(right)

    def build_defect(cause: str, amount: Column | None = None) -> Column:
        return F.struct(
            F.lit(cause).alias("cause"), F.lit(amount).cast("double").alias("amount")
        )

    total_defect = (
        F.when(total.isNull(), build_defect("missing_total"))
        .when(
            min_value != max_value,
            build_defect(
                "repeated_total",
                pick_closest_to_diff(total - min_value, total - max_value),
            ),
        )
        .when(loaded_at < get_latest_load_time(~is_total), build_defect("stale_total"))
    )
    is_expected = F.isnotnull("copies") | F.isnotnull("usual_value")
    component_defect = (
        F.when(
            value.isNull() & is_expected,
            build_defect("missing_component", F.col("usual_value")),
        )
        .when(
            F.col("copies") > 1,
            build_defect(
                "repeated_component",
                pick_closest_to_diff(min_value - value, max_value - value),
            ),
        )
        .when(
            loaded_at < get_latest_load_time(is_total), build_defect("stale_component")
        )
    )
    defects = check_items.withColumn(
        "defect", F.when(is_total, total_defect).otherwise(component_defect)
    )
    return (
        defects.filter(F.isnotnull("defect"))
        .select("*", "defect.*")
        .select(_FINDING_COLUMNS)
    )


def _find_mapping_errors(
    failures: DataFrame, roles: DataFrame, items: DataFrame, history: DataFrame
) -> DataFrame:
    """Find items whose inclusion or exclusion would make the check pass in most of their reported years."""
    has_similar_magnitude = (
        F.abs(F.abs("values_difference") - F.abs("value")) < 2 * codes.TOLERANCE
    )
    candidates = failures.join(items, _PLACE_YEAR_KEYS).filter(has_similar_magnitude)
    is_unmapped = F.isnull("is_total")
    matches = (
        join_null_safe(candidates, roles, ["check_name", "category", "item"], "left")
        .withColumn(
            "amount",
            F.when(is_unmapped, F.col("value")).when(
                ~F.col("is_total"), -F.col("value")
            ),
        )
        .filter(_explains_difference("amount"))
    )
    year_count = F.size(
        F.collect_set("year").over(
            Window.partitionBy(*_PLACE_ITEM_KEYS, "check_name", "category")
        )
    )
    return (
        matches.join(history, _PLACE_ITEM_KEYS)
        .withColumn("fitting_years", year_count)
        .filter(
            (F.col("fitting_years") > 1)
            & (2 * F.col("fitting_years") > F.col("reported_years"))
        )
        .withColumn(
            "cause", F.when(is_unmapped, "unmapped_item").otherwise("surplus_component")
        )
        .select(_FINDING_COLUMNS)
    )


def _rank_findings(findings: DataFrame, failures: DataFrame) -> DataFrame:
    """Rank each failure's findings, keeping the fallback cause only if no finding helps explain the difference."""
    diff = F.col("values_difference")
    amount = F.col("amount")
    fallback_cause = F.when(diff.isNull(), "no_components").otherwise("total_disagrees")
    fallbacks = failures.select(
        *_FAILURE_COLUMNS, "failing_rows", fallback_cause.alias("cause")
    )
    failure_window = Window.partitionBy(_FAILURE_COLUMNS)
    residual = F.least(
        F.abs(diff - amount), F.abs(diff - F.sum(amount).over(failure_window))
    )
    rank_window = failure_window.orderBy(
        "is_no_help",
        F.isnull("item"),
        F.col("cause") != "missing_total",
        F.abs(
            F.expr(gap_sql("values_difference - amount", "total_value"))
        ).asc_nulls_last(),
        "item",
        "cause",
    )
    return (
        findings.unionByName(fallbacks, allowMissingColumns=True)
        .withColumn(
            "is_no_help",
            F.coalesce(amount.isNotNull() & (residual >= F.abs(diff)), F.lit(False)),
        )
        .withColumn("finding", F.row_number().over(rank_window))
        .filter(F.isnotnull("item") | (F.col("finding") == 1))
        .withColumn("finding", F.row_number().over(rank_window).cast("long"))
        .withColumn(
            "closes_gap", F.coalesce(_explains_difference("amount"), F.lit(False))
        )
        .select(
            *_FAILURE_COLUMNS,
            "failing_rows",
            "finding",
            "cause",
            "item",
            "amount",
            "closes_gap",
        )
        .withColumnsRenamed({"place": "area", "category": "category_code"})
    )


def _explains_difference(amount_sql: str) -> Column:
    return (
        F.abs(F.expr(gap_sql(f"values_difference - ({amount_sql})", "total_value")))
        <= codes.TOLERANCE
    )
