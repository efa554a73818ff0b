"""Reports on the differences between the two sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.functions.measures import share_within
from crosstally.models import core, staging
from crosstally.operators.ordered import dense_rank_descending
from crosstally.operators.pairs import compute_pairwise_differences
from crosstally.operators.year_masks import distinct_years, year_block
from crosstally.storage.scratch import materialize

# In megatons; one tenth of the finest precision that either source reports.
_CHANGE_TOLERANCE = 1e-8


def find_top_positive_differences(comparison: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` countries by positive mean relative difference, breaking ties by country code."""
    avg_difference = F.col("avg_relative_difference")
    top_countries = (
        core.summarize_by_country(comparison)
        .filter(avg_difference > 0)
        .orderBy(avg_difference.desc(), "country_code")
        .limit(places)
    )
    # Only the rows remaining after the limit are collected into an array for ranking.
    sorted_countries = F.sort_array(
        F.collect_list(
            F.struct(
                -avg_difference, "country_code", avg_difference, "total_difference"
            )
        )
    )
    ranked = top_countries.agg(sorted_countries.alias("countries")).select(
        F.posexplode("countries").alias("index", "top")
    )
    return ranked.selectExpr(
        "index + 1L AS place",
        "top.country_code",
        "top.avg_relative_difference",
        "top.total_difference",
    )


def aggregate_world_by_year(comparison: DataFrame) -> DataFrame:
    """Aggregate both sources by year across all compared countries."""
    difference = F.sum("cw_value") - F.sum("fao_value")
    return comparison.groupBy("year").agg(
        F.count("*").alias("countries"),
        F.count_if(F.col("relative_difference") > 0).alias("countries_positive"),
        F.sum("cw_value").alias("cw_value"),
        F.sum("fao_value").alias("fao_value"),
        difference.alias("values_difference"),
        F.try_divide(difference, F.sum("fao_value")).alias("relative_difference"),
        core.mean_relative_difference().alias("avg_relative_difference"),
    )


def lasting_differences(
    comparison: DataFrame, min_ratio: float, min_years: int
) -> DataFrame:
    """Find runs of consecutive years in which the same source is higher by at least ``min_ratio`` of the FAO value.

    The higher source is derived from the signed difference, because the ratio changes sign for a net carbon sink.
    """
    higher_source = F.when(F.col("values_difference") > 0, "cw").otherwise("fao")
    year_window = Window.partitionBy("country_code", "higher_source").orderBy("year")
    return (
        comparison.filter(
            (F.abs("relative_difference") >= min_ratio)
            & (F.col("values_difference") != 0)
        )
        .withColumn("higher_source", higher_source)
        # Gaps and islands: year minus row number is constant within a run of consecutive years.
        .withColumn("spell", F.col("year") - F.row_number().over(year_window))
        .groupBy("country_code", "higher_source", "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("years"),
            F.sum("values_difference").alias("total_difference"),
        )
        .filter(F.col("years") >= min_years)
        .drop("spell")
    )


def compute_emission_trends(yearly_totals: DataFrame) -> DataFrame:
    """Compute each source's change between a country's first and last shared years, and flag which ones decreased."""

    def compute_change(source: str) -> Column:
        return (
            F.max_by(f"{source}_value", "year") - F.min_by(f"{source}_value", "year")
        ).alias(f"{source}_change")

    cw_decreased = F.col("cw_change") < -_CHANGE_TOLERANCE
    fao_decreased = F.col("fao_change") < -_CHANGE_TOLERANCE
    decrease_label = (
        F.when(cw_decreased & fao_decreased, "both")
        .when(cw_decreased, "cw_only")
        .when(fao_decreased, "fao_only")
        .otherwise("neither")
    )
    return (
        yearly_totals.dropna(subset=["cw_value", "fao_value"])
        .groupBy("country_code")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            compute_change("cw"),
            compute_change("fao"),
        )
        .filter("first_year < last_year")
        .withColumn("fell_in", decrease_label)
    )


def difference_by_category(cw: DataFrame, fao: DataFrame) -> DataFrame:
    """Break down each country's difference between the sources by category."""
    cw, fao = (
        totals.filter(F.isnotnull("value")) for totals in staging.align_totals(cw, fao)
    )
    return (
        compute_pairwise_differences(cw, fao, staging.CELL_KEYS)
        .groupBy("country_code", "ipcc_category_code", year_block())
        .agg(
            distinct_years().alias("years"),
            F.sum("gap").alias("gap"),
            F.sum("absolute_gap").alias("absolute_gap"),
        )
        .repartition("country_code")
        .groupBy("country_code", "ipcc_category_code")
        .agg(
            F.sum("years").alias("years"),
            F.sum("gap").alias("total_difference"),
            F.sum("absolute_gap").alias("absolute_difference"),
        )
        .withColumn("share", share_within("absolute_difference", "country_code"))
    )


def rank_granular_differences(pairs: DataFrame) -> DataFrame:
    """Rank every pair by relative difference across the whole dataset."""
    differences = materialize(
        core.with_differences(pairs).select(*staging.CELL_KEYS, "relative_difference")
    )
    return dense_rank_descending(
        differences, "relative_difference", "rank_by_relative_difference"
    )


def outer_join_sources(cw: DataFrame, fao: DataFrame) -> DataFrame:
    """Return totals per country, category and year from either source, including unmatched keys the comparison drops."""
    coverage = (
        F.when(F.col("fao_rows") == 0, "cw_only")
        .when(F.col("cw_rows") == 0, "fao_only")
        .otherwise("both")
    )
    return staging.cell_sums(
        staging.union_totals(cw, fao).dropna(subset=staging.CELL_KEYS)
    ).withColumn("coverage", coverage)


def find_year_gaps(cw: DataFrame, fao: DataFrame) -> DataFrame:
    """Find the gaps between each country's compared years and count how many of those years each source is missing.

    Missing years are never enumerated. Counts come from each source's running year count at both ends of a gap.
    """
    in_cw = F.col("cw_rows") > 0
    in_fao = F.col("fao_rows") > 0
    year_window = Window.partitionBy("country_code").orderBy("year")
    compared_years = (
        staging.cell_sums(
            staging.union_totals(cw, fao).filter(F.isnotnull("country_code"))
        )
        .repartition("country_code")
        .groupBy("country_code", "year")
        .agg(
            F.count_if(F.bool_or(in_cw)).over(year_window).alias("cw_years"),
            F.count_if(F.bool_or(in_fao)).over(year_window).alias("fao_years"),
            F.bool_or(in_cw & in_fao & F.isnotnull("ipcc_category_code")).alias(
                "compared"
            ),
        )
        .filter("compared")
    )

    def count_years_in_gap(counter_column: str) -> Column:
        return F.col(counter_column) - F.lag(counter_column).over(year_window) - 1

    return compared_years.select(
        "country_code",
        (F.lag("year").over(year_window) + 1).alias("first_missing_year"),
        (F.col("year") - 1).alias("last_missing_year"),
        count_years_in_gap("year").alias("missing_years"),
        (count_years_in_gap("year") - count_years_in_gap("cw_years")).alias(
            "missing_in_cw"
        ),
        (count_years_in_gap("year") - count_years_in_gap("fao_years")).alias(
            "missing_in_fao"
        ),
    ).filter(F.col("missing_years") > 0)
