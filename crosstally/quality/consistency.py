"""Consistency audits beyond the reconciliations: orphan components, derived items and totals by hierarchy level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.functions.measures import sum_where, with_check_status
from crosstally.quality import reconciliation
from crosstally.workspace import Workspace


def orphan_components(workspace: Workspace) -> DataFrame:
    """Return component groups that have no total, which every reconciliation silently drops."""

    def find_orphans(facts_sql: str, **hierarchies: str) -> DataFrame:
        return (
            _with_roles(workspace, facts_sql, **hierarchies)
            .groupBy("hierarchy", "place", "year", "category")
            .agg(
                F.bool_or("is_total").alias("has_total"),
                F.count("*").alias("parts"),
                F.sum("value").alias("sum"),
            )
            .filter(~F.col("has_total"))
            .selectExpr(
                "hierarchy",
                "string(place) AS area",
                "year",
                "category AS category_code",
                "parts",
                "sum AS parts_value",
            )
        )

    cw_orphans = find_orphans(
        reconciliation.CW_BY_COUNTRY, cw_ipcc=reconciliation.CW_SECTORS
    )
    fao_orphans = find_orphans(
        reconciliation.FAO_BY_AREA,
        fao_ipcc=reconciliation.FAO_SECTORS,
        fao_fao=reconciliation.AGRIFOOD_STAGES,
    )
    return cw_orphans.unionByName(fao_orphans)


def level_interchange(workspace: Workspace) -> DataFrame:
    """Check whether a country's yearly total changes when category totals are replaced by their components."""
    cw_df = _with_roles(
        workspace, reconciliation.CW_BY_COUNTRY, cw=reconciliation.CW_SECTORS
    ).drop("item")
    fao_df = _with_roles(
        workspace, reconciliation.FAO_BY_COUNTRY, fao=reconciliation.FAO_SECTORS
    ).drop("item")
    is_total = F.col("is_total")
    level_totals = (
        cw_df.unionByName(fao_df)
        .groupBy(
            F.col("hierarchy").alias("source"),
            F.col("place").alias("country_code"),
            "year",
            "category",
        )
        .agg(
            sum_where(is_total).alias("total"), sum_where(~is_total).alias("components")
        )
        .groupBy("source", "country_code", "year")
        .agg(
            F.sum("total").alias("level_1_value"),
            F.sum(F.coalesce("components", "total")).alias("detailed_value"),
        )
        .filter(F.isnotnull("level_1_value"))
    )
    return with_check_status(level_totals, "level_1_value", F.col("detailed_value"))


def audit_remainders(fao_data: DataFrame) -> DataFrame:
    """Check that sector totals equal components plus the stored remainder, which a partial upload can leave stale."""
    item_code = F.col("item_code")

    def aggregate_remainder(remainder: codes.Remainder) -> Column:
        return F.struct(
            F.lit(remainder.item).cast("long").alias("item_code"),
            sum_where(item_code == remainder.total).alias("total_value"),
            F.zeroifnull(sum_where(item_code.isin(*remainder.parts))).alias(
                "parts_value"
            ),
            sum_where(item_code == remainder.item).alias("stored_value"),
            F.bool_or(item_code.isin(remainder.item, *remainder.parts)).alias(
                "applies"
            ),
        )

    sector_sums = (
        fao_data.filter(
            item_code.isin(
                [code for r in codes.REMAINDERS for code in (r.item, r.total, *r.parts)]
            )
        )
        .groupBy("area_code", "year")
        .agg(F.array(*map(aggregate_remainder, codes.REMAINDERS)).alias("remainders"))
        .select("area_code", "year", F.inline("remainders"))
        .filter("applies")
        .drop("applies")
    )
    return with_check_status(
        sector_sums, "total_value", F.col("parts_value") + F.col("stored_value")
    )


def retail_split_check(fao_data: DataFrame) -> DataFrame:
    """Check that the two derived food retail items sum to the published total."""
    items = {
        "total_value": codes.FOOD_RETAIL,
        "energy_value": codes.RETAIL_ENERGY,
        "f_gas_value": codes.RETAIL_F_GASES,
    }
    retail_sums = (
        fao_data.filter(F.col("item_code").isin(*items.values()))
        .groupBy("area_code", "year")
        .agg(
            *(
                sum_where(F.col("item_code") == code).alias(name)
                for name, code in items.items()
            )
        )
    )
    energy = F.col("energy_value")
    f_gases = F.col("f_gas_value")
    return with_check_status(
        retail_sums, "total_value", F.coalesce(energy + f_gases, energy, f_gases)
    )


def _with_roles(workspace: Workspace, facts_sql: str, **hierarchies: str) -> DataFrame:
    """Join fact rows to their ``category`` and role (total or component) in each named ``hierarchy``."""
    roles_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS hierarchy, * FROM ({reconciliation.category_roles_sql(hierarchy)})"
        for name, hierarchy in hierarchies.items()
    )
    return workspace.sql(facts_sql).join(workspace.sql(roles_sql), "item")
