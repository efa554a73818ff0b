"""Audits of the foreign key, uniqueness and not-null constraints, which the stored tables do not enforce."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.operators.merge import MergeRule
from crosstally.workspace import TABLES, Workspace

# (child table, foreign key column, parent table, referenced column)
FOREIGN_KEYS = (
    ("cw_data", "sector", "cw_items", "sector"),
    ("cw_data", "iso_code3", "countries", "iso_alpha3_code"),
    ("fao_data", "item_code", "fao_items", "item_code"),
    ("fao_data", "area_code", "countries", "m49_code"),
    ("cw_items", "ipcc_category_code", "ipcc_categories", "ipcc_category_code"),
    ("fao_items", "ipcc_category_code", "ipcc_categories", "ipcc_category_code"),
    ("fao_items", "fao_category_code", "fao_categories", "fao_category_code"),
)


def unmatched_codes(workspace: Workspace) -> DataFrame:
    """Return foreign key values missing from their parent dimension, with the number of rows that use them."""

    def check_foreign_key(
        table: str, column: str, parent_table: str, parent_column: str
    ) -> DataFrame:
        # Aggregate before the join so that it processes only one row per code.
        code_counts = (
            workspace[table]
            .filter(F.isnotnull(column))
            .groupBy(F.col(column).alias("code"))
            .count()
        )
        return code_counts.join(
            workspace[parent_table], F.col("code") == F.col(parent_column), "left_anti"
        ).select(
            F.lit(TABLES[table][0]).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("code").cast("string"),
            F.col("count").alias("row_count"),
        )

    return reduce(
        DataFrame.unionByName,
        (check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def find_duplicate_keys(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Return duplicate merge keys, flagging those with conflicting values."""
    min_value = F.min("value")
    max_value = F.max("value")
    has_nulls = F.count("value") < F.count("*")
    return (
        df.groupBy(*rule.keys)
        .agg(
            F.count("*").alias("copies"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            (min_value.isNotNull() & (has_nulls | (min_value != max_value))).alias(
                "conflicting"
            ),
        )
        .filter(F.col("copies") > 1)
        .select(
            F.lit(rule.table).alias("table_name"),
            F.concat_ws(
                "/", *(F.col(key).cast("string") for key in rule.keys if key != "year")
            ).alias("series"),
            *("year", "copies", "min_value", "max_value", "conflicting"),
        )
    )


def profile_nulls(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Count nulls per column in a single pass, flagging required columns that contain any."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(not field.nullable).alias("required"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
        )
        for field in rule.schema
    ]
    status = F.when(
        F.col("required") & (F.col("null_count") > 0), codes.NOT_OK
    ).otherwise(codes.OK)
    profile = df.agg(F.array(*column_stats).alias("columns"))
    return profile.select(
        F.lit(rule.table).alias("table_name"), F.inline("columns")
    ).withColumn("status", status)
