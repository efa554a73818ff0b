"""Cluster countries by the sector mix of their emissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.functions.measures import sum_where
from crosstally.operators.kmeans import kmeans
from crosstally.storage.scratch import materialize

SHARE_COLUMNS = {
    f"share_{category.lower()}": category for category in codes.MAIN_CATEGORIES
}


def compute_sector_mix(fao_totals: DataFrame) -> DataFrame:
    """Compute each main category's share per country across all years. Sinks contribute their absolute value."""
    category = F.col("ipcc_category_code")
    total = F.sum("size")
    shares = [
        F.try_divide(F.zeroifnull(sum_where(category == c, "size")), total).alias(n)
        for n, c in SHARE_COLUMNS.items()
    ]
    return (
        fao_totals.filter(
            F.isnotnull("iso_alpha3_code") & category.isin(*codes.MAIN_CATEGORIES)
        )
        .withColumn("size", F.abs("value"))
        .groupBy(F.col("iso_alpha3_code").alias("country_code"))
        .agg(*shares)
        .dropna()
    )


def cluster_by_sector_mix(fao_totals: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means on :func:`compute_sector_mix`, adding each country's ``cluster`` and ``distance`` to its centroid."""
    return kmeans(
        materialize(compute_sector_mix(fao_totals)), list(SHARE_COLUMNS), num_clusters
    )
