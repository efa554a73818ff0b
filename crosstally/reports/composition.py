"""Reports on the composition of emissions: the agrifood share of the total and breakdowns by sector."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.functions.measures import share_within, sum_where
from crosstally.models import staging


def agrifood_share(fao_data: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the agrifood share of total emissions per country and year. Carbon sinks can push it outside [0, 1]."""
    item_code = F.col("item_code")
    agrifood = sum_where(item_code == codes.AGRIFOOD_TOTAL)
    total = sum_where(item_code == codes.ALL_SECTORS_TOTAL)
    return (
        staging.with_country_code(
            fao_data.filter(
                item_code.isin(codes.AGRIFOOD_TOTAL, codes.ALL_SECTORS_TOTAL)
            ),
            countries,
        )
        .groupBy("country_code", "year")
        .agg(
            agrifood.alias("agrifood_value"),
            total.alias("total_value"),
            (total - agrifood).alias("other_value"),
            F.try_divide(agrifood, total).alias("share"),
        )
    )


def world_agrifood_share(country_shares: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`agrifood_share` by year, over the countries that have both values."""
    agrifood = F.sum("agrifood_value")
    total = F.sum("total_value")
    return (
        country_shares.dropna(subset=["agrifood_value", "total_value"])
        .groupBy("year")
        .agg(
            F.count("*").alias("countries"),
            agrifood.alias("agrifood_value"),
            total.alias("total_value"),
            F.try_divide(agrifood, total).alias("share"),
        )
    )


def agrifood_subcategories(
    fao_data: DataFrame,
    fao_items: DataFrame,
    fao_categories: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Aggregate agrifood emissions by country, year and food system stage."""
    stages = fao_categories.filter(
        F.col("top_level_category_code") == codes.AGRIFOOD_SYSTEMS
    )
    total_items = fao_items.filter(F.col("fao_category_level") == codes.TOTAL_LEVEL)
    stage_totals = fao_data.join(
        total_items.join(stages, "fao_category_code", "left_semi"), "item_code"
    )
    return (
        staging.with_country_code(stage_totals, countries)
        .groupBy("country_code", "year", "fao_category_code")
        .agg(F.sum("value").alias("value"))
        .withColumn("share", share_within("value", "country_code", "year"))
        .join(stages, "fao_category_code")
        .select(
            "country_code",
            "year",
            "fao_category_code",
            "fao_category_name",
            "value",
            "share",
        )
    )


def sector_shares(cw: DataFrame, fao: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each category's share of world emissions per source and year, excluding regional totals."""
    cw_country_totals = cw.join(
        countries, F.col("iso_code3") == F.col("iso_alpha3_code"), "left_semi"
    )
    return (
        staging.union_totals(cw_country_totals, fao)
        .dropna()
        .groupBy("is_cw", "year", "ipcc_category_code")
        .agg(
            F.count_distinct("country_code").alias("countries"),
            F.sum("value").alias("value"),
        )
        .select(
            F.when(F.col("is_cw"), "cw").otherwise("fao").alias("source"),
            *("year", "ipcc_category_code", "countries", "value"),
            share_within("value", "is_cw", "year").alias("share"),
        )
    )


def hierarchy_crosstab(
    fao_data: DataFrame, fao_items: DataFrame, countries: DataFrame
) -> DataFrame:
    """Cross-tabulate yearly emissions by IPCC sector and food system stage."""
    return (
        fao_data.filter(F.isnotnull("value"))
        .join(countries, F.col("area_code") == F.col("m49_code"), "left_semi")
        .join(
            fao_items.filter(F.col("ipcc_category_level") == codes.COMPONENT_LEVEL),
            "item_code",
        )
        .groupBy("year", "ipcc_category_code", "fao_category_code")
        .agg(F.sum("value").alias("value"))
        .withColumns(
            {
                "share_of_ipcc_category": share_within(
                    "value", "year", "ipcc_category_code"
                ),
                "share_of_fao_category": share_within(
                    "value", "year", "fao_category_code"
                ),
            }
        )
    )


def key_items(
    fao_data: DataFrame, fao_items: DataFrame, countries: DataFrame, coverage: float
) -> DataFrame:
    """Find the fewest level-2 items that reach ``coverage`` in each country's latest year. Sinks count by absolute value."""
    component_items = fao_items.filter(
        F.col("ipcc_category_level") == codes.COMPONENT_LEVEL
    )
    component_facts = fao_data.filter(F.col("value") != 0).join(
        component_items, "item_code", "left_semi"
    )
    country_window = Window.partitionBy("country_code")
    magnitude_window = country_window.orderBy(
        F.round(F.abs("value"), 6).desc(), "item_code"
    )
    return (
        staging.with_country_code(component_facts, countries)
        .groupBy("country_code", "year", "item_code")
        .agg(
            F.sum("value").alias("value"),
            F.rank().over(country_window.orderBy(F.desc("year"))).alias("recency"),
        )
        .filter("recency = 1")
        .withColumn(
            "share",
            F.try_divide(F.abs("value"), F.sum(F.abs("value")).over(country_window)),
        )
        .withColumns(
            {
                "place": F.count("*").over(magnitude_window),
                "running_share": F.sum("share").over(magnitude_window),
            }
        )
        .filter(F.round(F.col("running_share") - F.col("share"), 9) < coverage)
        .select(
            "country_code",
            "year",
            "place",
            "item_code",
            "value",
            "share",
            "running_share",
        )
    )
