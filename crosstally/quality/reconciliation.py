"""Reconciliation checks that verify a published total equals the sum of its components.

Checks are declarative: each has a small query that assigns items a *role*, either total or component of a category.
A single statement evaluates any number of checks, so checks on the same source query share scans and
shuffles. They are written in SQL, with ``{logical name}`` table placeholders, because they are stored as catalog views.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from crosstally import codes
from crosstally.functions.sql_text import gap_sql, in_sql, literal_sql, status_sql

# Source queries, one per fact table and geographic grain (country or area) at which totals must reconcile.
_MEASURES = "year, nanvl(value, NULL) AS value, upload_timestamp_utc"
CW_BY_COUNTRY = (
    f"SELECT iso_code3 AS place, sector AS item, {_MEASURES} FROM {{cw_data}}"
)
FAO_BY_AREA = (
    f"SELECT area_code AS place, item_code AS item, {_MEASURES} FROM {{fao_data}}"
)
FAO_BY_COUNTRY = f"""
    SELECT iso_alpha3_code AS place, item_code AS item, {_MEASURES}
    FROM {{fao_data}} JOIN {{countries}} ON area_code = m49_code AND iso_alpha3_code IS NOT NULL"""

# Hierarchy queries, which map each item to its category and its level within that category.
CW_SECTORS = "SELECT sector AS item, ipcc_category_code AS category, ipcc_category_level AS level FROM {cw_items}"
FAO_SECTORS = "SELECT item_code AS item, ipcc_category_code AS category, ipcc_category_level AS level FROM {fao_items}"
AGRIFOOD_STAGES = f"""
    SELECT item_code AS item, fao_category_code AS category, fao_category_level AS level FROM {{fao_items}}
    WHERE fao_category_code IN (
        SELECT fao_category_code FROM {{fao_categories}} WHERE top_level_category_code = '{codes.AGRIFOOD_SYSTEMS}')"""

_DIFFERENCE_SQL = gap_sql("total_value - parts_value", "total_value")


@dataclass(frozen=True)
class ReconciliationCheck:
    """A reconciliation definition, including its view's column names for the category, sum and difference.

    By default a total is checked only if it has components and its area is known. With
    ``lists_every_total``, every total is included, and a total without components fails.
    """

    name: str
    figures: str
    roles: str
    category_column: str | None = None
    sum_column: str = "summarized_value"
    gap_column: str = "values_difference"
    lists_every_total: bool = False


def category_roles_sql(hierarchy_sql: str) -> str:
    """Build SQL that marks each category's level-1 items as totals and its level-2 items as components."""
    return f"""
        SELECT item, category, level = {codes.TOTAL_LEVEL} AS is_total FROM ({hierarchy_sql})
        WHERE level IN ({codes.TOTAL_LEVEL}, {codes.COMPONENT_LEVEL}) AND category IS NOT NULL"""


def grand_total_roles_sql(
    total_item: str | int, hierarchy_sql: str, also: Iterable[int] = ()
) -> str:
    """Build SQL that marks one item as the total of all level-1 items plus the uncategorized items in ``also``."""
    literal_rows = [
        f"({literal_sql(total_item)}, NULL, true)",
        *(f"({literal_sql(item)}, NULL, false)" for item in also),
    ]
    return f"""
        SELECT item, string(NULL) AS category, false AS is_total FROM ({hierarchy_sql}) WHERE level = {codes.TOTAL_LEVEL}
        UNION ALL VALUES {", ".join(literal_rows)}"""


def build_fao_sector_check(name: str, *categories: str) -> ReconciliationCheck:
    """Build a check of the given FAO sector totals against their items, skipping categories not in the dimension."""
    sectors_sql = f"""{FAO_SECTORS} SEMI JOIN {{ipcc_categories}} USING (ipcc_category_code)
        WHERE {in_sql("ipcc_category_code", categories)}"""
    roles = category_roles_sql(sectors_sql)
    return ReconciliationCheck(
        name,
        FAO_BY_AREA,
        roles,
        "ipcc_category_code",
        "level_2_items_sum",
        lists_every_total=True,
    )


CHECKS = {
    check.name: check
    for check in (
        ReconciliationCheck(
            "cw_ipcc_test_1",
            CW_BY_COUNTRY,
            category_roles_sql(CW_SECTORS),
            "ipcc_category_code",
        ),
        ReconciliationCheck(
            "cw_ipcc_test_2",
            CW_BY_COUNTRY,
            grand_total_roles_sql(codes.CW_GRAND_TOTAL, CW_SECTORS),
            gap_column="abs(values_difference) AS absolute_difference",
        ),
        build_fao_sector_check("fao_ipcc_test_1", codes.AGRICULTURE, codes.LAND_USE),
        build_fao_sector_check("fao_ipcc_test_1_2", codes.AGRICULTURE),
        ReconciliationCheck(
            "fao_ipcc_test_2",
            FAO_BY_COUNTRY,
            grand_total_roles_sql(
                codes.ALL_SECTORS_TOTAL, FAO_SECTORS, also=[codes.OTHER_EMISSIONS]
            ),
        ),
        ReconciliationCheck(
            "fao_fao_test_1",
            FAO_BY_AREA,
            category_roles_sql(AGRIFOOD_STAGES),
            "fao_category_code",
        ),
        ReconciliationCheck(
            "fao_fao_test_2",
            FAO_BY_AREA,
            grand_total_roles_sql(codes.AGRIFOOD_TOTAL, AGRIFOOD_STAGES),
        ),
    )
}


def group_checks_by_source(
    checks: Iterable[ReconciliationCheck],
) -> dict[str, list[ReconciliationCheck]]:
    """Group checks by the source query they read."""
    groups: dict[str, list[ReconciliationCheck]] = {}
    for check in checks:
        groups.setdefault(check.figures, []).append(check)
    return groups


def roles_sql(checks: Sequence[ReconciliationCheck]) -> str:
    """Build SQL that unions the role queries of the given checks, which must share a source query."""
    return " UNION ALL ".join(
        f"SELECT '{check.name}' AS check_name, {check.lists_every_total} AS lists_every_total, * FROM ({check.roles})"
        for check in checks
    )


def results_sql(
    checks: Iterable[ReconciliationCheck], tolerance: float = codes.TOLERANCE
) -> str:
    """Build SQL that returns one row per check and stored total, in a schema common to all checks."""
    comparison_sql = " UNION ALL ".join(
        _totals_with_component_sums_sql(*group)
        for group in group_checks_by_source(checks).items()
    )
    return f"""
        SELECT *, {status_sql("values_difference", tolerance)} AS status
        FROM (SELECT *, {_DIFFERENCE_SQL} AS values_difference FROM ({comparison_sql}))"""


def view_sql(check: ReconciliationCheck, tolerance: float = codes.TOLERANCE) -> str:
    """Build SQL that returns one check's results with its configured column names."""
    category_columns = (
        [f"category AS {check.category_column}"] if check.category_column else []
    )
    measure_columns = [
        "total_value",
        f"parts_value AS {check.sum_column}",
        check.gap_column,
    ]
    columns = ", ".join(
        ["country_code", "year", *category_columns, *measure_columns, "status"]
    )
    return f"SELECT {columns} FROM ({results_sql([check], tolerance)})"


def failures_sql(
    table: str, checks: Sequence[ReconciliationCheck], unit_check: str | None
) -> str:
    """Build SQL that returns ``check_name, failures`` for a fact table's ``checks`` and ``unit_check`` in two scans.

    One scan sums the components. The other counts the totals by value and aggregates all remaining rows into one
    row per unit.
    """
    location_column, item_column = (
        ("iso_code3", "sector") if table == "cw_data" else ("area_code", "item_code")
    )
    facts_sql = f"SELECT {location_column} AS own_place, {item_column} AS item, year, nanvl(value, NULL) AS value, unit FROM {{{table}}}"
    location_exprs = "own_place AS place, true AS is_known"
    country_join = ""
    if table == "fao_data":
        is_country_check = in_sql(
            "check_name",
            ["", *(check.name for check in checks if check.figures == FAO_BY_COUNTRY)],
        )
        location_exprs = f"if({is_country_check}, iso_alpha3_code, string(own_place)) AS place, m49_code IS NOT NULL AS is_known"
        country_join = "LEFT JOIN {countries} ON own_place = m49_code"
    failure_counts = [
        f"'{check.name}', sum(copies) FILTER (WHERE fails AND check_name = '{check.name}')"
        for check in checks
    ]
    if unit_check:
        failure_counts.append(f"'{unit_check}', bigint(min(unit) <> max(unit))")
    return f"""(
        WITH roles AS ({roles_sql(checks)}),
        totals AS (
            SELECT *, {location_exprs} FROM (
                SELECT check_name, lists_every_total, category, if(is_total, own_place, NULL) AS own_place,
                    if(is_total, year, NULL) AS year, if(is_total, value, NULL) AS total_value,
                    unit, count(*) AS copies
                FROM ({facts_sql}) LEFT JOIN (SELECT * FROM roles WHERE is_total) USING (item)
                GROUP BY ALL)
            {country_join}),
        sums AS (
            SELECT check_name, place, year, category, sum(value) AS parts_value
            FROM (SELECT *, {location_exprs} FROM ({facts_sql}) JOIN roles USING (item) {country_join} WHERE NOT is_total)
            GROUP BY ALL),
        judged AS (
            SELECT totals.check_name, copies, unit, (lists_every_total OR sums.place IS NOT NULL AND is_known)
                AND {status_sql(_DIFFERENCE_SQL)} = '{codes.NOT_OK}' AS fails
            FROM totals LEFT JOIN sums ON totals.place = sums.place AND totals.year = sums.year
                AND totals.check_name = sums.check_name AND totals.category <=> sums.category)
        SELECT explode(tallies) AS (check_name, failures)
        FROM (SELECT map({", ".join(failure_counts)}) AS tallies FROM judged))"""


def _totals_with_component_sums_sql(
    source_sql: str, checks: Sequence[ReconciliationCheck]
) -> str:
    country_column = "total.place"
    country_join = ""
    is_known = "true"
    if source_sql == FAO_BY_AREA:
        country_column = "iso_alpha3_code"
        is_known = "m49_code IS NOT NULL"
        country_join = "LEFT JOIN {countries} ON total.place = m49_code"
    # As in operators.joins.join_null_safe, null-safe equality also lets Spark split partitions skewed by duplicate totals.
    return f"""(
        WITH placed AS (SELECT * FROM ({source_sql}) JOIN ({roles_sql(checks)}) USING (item)),
        sums AS (
            SELECT place, year, check_name, category, sum(value) AS parts_value
            FROM placed WHERE NOT is_total GROUP BY place, year, check_name, category)
        SELECT total.check_name, string(total.place) AS place, {country_column} AS country_code, total.year, total.category,
            total.value AS total_value, parts_value
        FROM placed AS total
        LEFT JOIN sums ON total.place = sums.place AND total.year = sums.year
            AND total.check_name = sums.check_name AND total.category <=> sums.category
        {country_join}
        WHERE is_total AND (lists_every_total OR sums.place IS NOT NULL AND {is_known}))"""
