"""Staging models: map both sources' category totals to shared codes and join them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.functions.measures import to_megatons, sum_where
from crosstally.operators.pairs import salted_join
from crosstally.workspace import Workspace

# Join keys for the two sources. Each distinct combination of key values is called a cell.
CELL_KEYS = ["country_code", "ipcc_category_code", "year"]


def filter_category_totals(items: DataFrame) -> DataFrame:
    """Filter a dimension table to the sectors or items that represent category totals."""
    return items.filter(F.col("ipcc_category_level") == codes.TOTAL_LEVEL)


def get_cw_totals(cw_data: DataFrame, cw_items: DataFrame) -> DataFrame:
    """Return the CW category totals, in megatons."""
    return cw_data.join(filter_category_totals(cw_items), "sector").select(
        "iso_code3", "year", "ipcc_category_code", "value"
    )


def get_fao_totals(
    fao_data: DataFrame, fao_items: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the FAO category totals, in kilotons. The join to ``countries`` drops regional aggregates."""
    return (
        fao_data.join(filter_category_totals(fao_items), "item_code")
        .join(countries, F.col("area_code") == F.col("m49_code"))
        .select("iso_alpha3_code", "year", "ipcc_category_code", "value")
    )


def get_source_totals(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`get_cw_totals` and :func:`get_fao_totals` to the workspace's tables."""
    cw = get_cw_totals(workspace["cw_data"], workspace["cw_items"])
    return cw, get_fao_totals(
        workspace["fao_data"], workspace["fao_items"], workspace["countries"]
    )


def with_country_code(fao_data: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ISO alpha-3 code to FAO rows as ``country_code``, dropping areas that have none."""
    iso_lookup = countries.select(
        F.col("m49_code").alias("area_code"),
        F.col("iso_alpha3_code").alias("country_code"),
    )
    return fao_data.join(iso_lookup.filter(F.isnotnull("country_code")), "area_code")


def align_totals(cw: DataFrame, fao: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert both sources' totals to a common schema: the cell keys and ``value`` in megatons."""
    cw = cw.withColumnRenamed("iso_code3", "country_code")
    fao = fao.withColumnRenamed("iso_alpha3_code", "country_code")
    return cw.select(*CELL_KEYS, "value"), fao.select(
        *CELL_KEYS, to_megatons("value").alias("value")
    )


def union_totals(cw: DataFrame, fao: DataFrame) -> DataFrame:
    """Union the outputs of :func:`align_totals`, with ``is_cw`` identifying the source."""
    cw, fao = align_totals(cw, fao)
    return cw.withColumn("is_cw", F.lit(True)).unionByName(
        fao.withColumn("is_cw", F.lit(False))
    )


def join_totals(cw: DataFrame, fao: DataFrame) -> DataFrame:
    """Inner join the CW and FAO totals on the cell keys, producing one row per matching pair."""
    cw, fao = align_totals(cw, fao)
    return salted_join(
        cw.withColumnRenamed("value", "cw_value"),
        fao.withColumnRenamed("value", "fao_value"),
        CELL_KEYS,
    )


def cell_sums(totals: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`union_totals` into each source's row count and sum per cell."""
    is_cw = F.col("is_cw")
    return totals.groupBy(CELL_KEYS).agg(
        F.count_if(is_cw).alias("cw_rows"),
        F.count_if(~is_cw).alias("fao_rows"),
        sum_where(is_cw).alias("cw_value"),
        sum_where(~is_cw).alias("fao_value"),
    )


def aggregate_pair_totals(cells: DataFrame) -> DataFrame:
    """Compute the row count (``pairs``) and source sums that :func:`join_totals` would yield per country and year.

    Avoids the join by weighting each row by the other source's row count in the same cell.
    """
    cw_rows = F.col("cw_rows")
    fao_rows = F.col("fao_rows")
    return (
        cells.filter((cw_rows > 0) & (fao_rows > 0) & F.isnotnull("ipcc_category_code"))
        # Each country now has only one row per category and year. Partitioning by country saves later windows a shuffle.
        .repartition("country_code")
        .groupBy("country_code", "year")
        .agg(
            F.sum(cw_rows * fao_rows).alias("pairs"),
            F.sum(F.col("cw_value") * fao_rows).alias("cw_value"),
            F.sum(F.col("fao_value") * cw_rows).alias("fao_value"),
        )
    )


def yearly_totals(cw: DataFrame, fao: DataFrame) -> DataFrame:
    """Sum both sources' totals per country and year, over the categories they share."""
    return aggregate_pair_totals(cell_sums(union_totals(cw, fao))).drop("pairs")
