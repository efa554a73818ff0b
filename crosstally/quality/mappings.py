"""Audits of the manually maintained dimensions for mappings that cause the models to double-count or drop values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.operators.joins import join_null_safe
from crosstally.workspace import Workspace


def find_mapping_defects(workspace: Workspace) -> DataFrame:
    """Return one row per ``mapping``, ``entry`` and ``defect``, with the entry's fact row count in ``fact_rows``."""
    entries = (
        _select_mapping_entries(workspace["cw_items"], "cw_ipcc", "sector", "ipcc")
        .unionByName(
            _select_mapping_entries(
                workspace["fao_items"], "fao_ipcc", "item_code", "ipcc"
            )
        )
        .unionByName(
            _select_mapping_entries(
                workspace["fao_items"], "fao_fao", "item_code", "fao"
            )
        )
    )
    defects = _find_hierarchy_defects(entries).unionByName(
        _find_country_defects(workspace["countries"])
    )
    row_counts = _count_rows_per_entry(workspace["cw_data"], "sector").unionByName(
        _count_rows_per_entry(workspace["fao_data"], "item_code", "area_code")
    )
    return defects.join(row_counts, ["fact_column", "entry"], "left").select(
        "mapping", "entry", "defect", F.zeroifnull("count").alias("fact_rows")
    )


def _select_mapping_entries(
    dimension: DataFrame, mapping: str, key_column: str, hierarchy: str
) -> DataFrame:
    return dimension.selectExpr(
        f"'{mapping}' AS mapping",
        f"'{key_column}' AS fact_column",
        f"string({key_column}) AS entry",
        f"'{hierarchy}' AS hierarchy",
        f"{hierarchy}_category_code AS category",
        f"{hierarchy}_category_level AS level",
    )


def _find_hierarchy_defects(entries: DataFrame) -> DataFrame:
    level = F.col("level")
    has_category = F.isnotnull("category")
    is_total, is_component = (
        has_category & (level == code)
        for code in (codes.TOTAL_LEVEL, codes.COMPONENT_LEVEL)
    )
    total_counts = (
        entries.filter(is_total)
        .groupBy("hierarchy", "category", "mapping")
        .agg(F.count("*").alias("totals"))
    )
    source_counts = total_counts.groupBy("hierarchy", "category").agg(
        F.count("*").alias("sources")
    )
    enriched_df = entries.join(total_counts, total_counts.columns[:-1], "left").join(
        source_counts, source_counts.columns[:-1], "left"
    )
    return _explode_defects(
        enriched_df,
        no_category=~has_category & level.isNotNull(),
        no_level=has_category & ~(is_total | is_component).eqNullSafe(True),
        shared_total=is_total & (F.col("totals") > 1),
        no_total=is_component & F.isnull("totals"),
        one_source=is_total & (F.col("hierarchy") == "ipcc") & (F.col("sources") == 1),
    )


def _find_country_defects(countries: DataFrame) -> DataFrame:
    iso_column = "iso_alpha3_code"
    entries = join_null_safe(
        countries, countries.groupBy(iso_column).count(), [iso_column]
    ).selectExpr(
        "'country' AS mapping",
        "'area_code' AS fact_column",
        "string(m49_code) AS entry",
        iso_column,
        "count",
    )
    return _explode_defects(
        entries,
        no_code=F.isnull(iso_column),
        shared_code=F.isnotnull(iso_column) & (F.col("count") > 1),
    )


def _explode_defects(entries: DataFrame, **conditions: Column) -> DataFrame:
    defect_names = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return entries.select(
        "mapping", "fact_column", "entry", F.explode(defect_names).alias("defect")
    )


def _count_rows_per_entry(facts: DataFrame, *columns: str) -> DataFrame:
    """Count rows per value of each column in a single scan, shuffling only the counts."""
    counts = (
        facts.unpivot([], list(columns), "fact_column", "entry")
        .groupBy("fact_column", "entry")
        .count()
    )
    return counts.withColumn("entry", F.col("entry").cast("string"))
