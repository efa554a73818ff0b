"""Schema enforcement. Spark ignores ``nullable=False`` on files, so it is enforced here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def _required_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if not field.nullable]


def has_missing_required(schema: StructType) -> Column:
    """Return a predicate that is true for rows with a null in any required column."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in _required_columns(schema)))


def missing_columns(schema: StructType) -> Column:
    """Return the comma-separated names of the required columns that are null in a row, in schema order."""
    return F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in _required_columns(schema))
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols``, then cast the schema's columns in order. A null in a required one fails the query."""

    def cast_field_sql(field: StructField) -> str:
        expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
        if not field.nullable:
            # spark_partition_id() blocks predicate pushdown. Without it, a later filter on the column could push
            # this check down to rows that an earlier filter is about to drop.
            message = f"concat('Required column {field.name} is null in partition ', spark_partition_id())"
            expr = f"coalesce({expr}, raise_error({message}))"
        return f"{expr} AS {field.name}"

    return df.selectExpr(*passthrough_cols, *map(cast_field_sql, schema))
