"""Summary statistics for reconciliation failures, and samples for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.operators.sampling import sample_per_group
from crosstally.quality.reconciliation import CHECKS, results_sql
from crosstally.workspace import Workspace


def run_reconciliations(workspace: Workspace) -> DataFrame:
    """Return the combined results of all seven reconciliations."""
    return workspace.sql(results_sql(CHECKS.values()))


def summarize_errors(results: DataFrame) -> DataFrame:
    """Summarize each check's failure count, failures caused by missing values, and the size of the differences."""
    is_failure = F.col("status") == codes.NOT_OK
    is_mismatch = is_failure & F.isnotnull("values_difference")
    abs_diff = F.when(is_mismatch, F.abs("values_difference"))
    # Add a placeholder row per check so that checks with no results still appear in the summary.
    placeholders = results.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CHECKS))).alias("check_name")
    )
    return (
        results.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(
            F.count("status").alias("rows_checked"),
            F.count_if(is_failure).alias("not_ok"),
            F.count_if(is_failure & F.isnull("values_difference")).alias(
                "not_comparable"
            ),
            F.max(abs_diff).alias("largest_gap"),
            F.try_divide(
                F.sum(abs_diff), F.sum(F.when(is_mismatch, F.abs("total_value")))
            ).alias("relative_gap"),
        )
    )


def sample(results: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a random sample of up to ``sample_size`` failing rows per check."""
    detail_columns = ["country_code", "year", "total_value", "parts_value"]
    failed_df = results.filter(F.col("status") == codes.NOT_OK).select(
        "check_name", "place", "category", *detail_columns
    )
    sampled_df = sample_per_group(
        failed_df, "check_name", sample_size, seed, derived=["parts_value"]
    )
    return sampled_df.select(
        "check_name", "draw", F.col("population").alias("failures"), *detail_columns
    )
