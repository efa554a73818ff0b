"""Parse paginated JSON responses from the cw publisher. Each page holds series records with nested yearly values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.sources.arrivals import read_texts

TEXT_FIELDS = ("iso_code3", "country", "data_source", "sector", "gas", "unit")

_TEXT_FIELDS_DDL = ", ".join(f"{name}: string" for name in TEXT_FIELDS)
_RECORD_SCHEMA = f"struct<id: bigint, {_TEXT_FIELDS_DDL}, emissions: array<struct<year: bigint, value: double>>>"
_ENVELOPE_SCHEMA = f"pages array<struct<data: array<{_RECORD_SCHEMA}>, end_of_page: bigint>>, malformed string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Spark stops parsing after the first JSON value. Append a sentinel to the body to detect trailing content.
_BODY_WITH_SENTINEL = """concat('{"pages":[', body, ',{"end_of_page":', string(octet_length(body)), '}]}')"""
_IS_ONE_DOCUMENT = (
    "parsed.malformed IS NULL AND get(parsed.pages, 1).end_of_page = octet_length(body)"
)

_HAS_ONLY_OBJECTS = "forall(data, r -> r IS NOT NULL AND forall(r.emissions, point -> point IS NOT NULL) IS NOT FALSE)"

# Spark coerces any JSON value in a string field to text, so 5 and "5" are indistinguishable. Only pages where
# that could matter are parsed a second time, as variants, to check the original types.
_RECORD_TEXT_FIELDS = ", ".join(f"r.{name}" for name in TEXT_FIELDS)
_NON_STRING_JSON_PATTERN = r"(?m)^(?:[-\d\[{]|true$|false$)"
_TEXT_VARIANT_SCHEMA = (
    f"data array<struct<{', '.join(f'{name}: variant' for name in TEXT_FIELDS)}>>"
)
_TEXT_FIELDS_ARE_STRINGS = rf"""(
    NOT exists(data, r -> concat_ws('\n', {_RECORD_TEXT_FIELDS}) RLIKE r'{_NON_STRING_JSON_PATTERN}')
    OR forall(
        flatten(transform(from_json(body, '{_TEXT_VARIANT_SCHEMA}').data, r -> array({_RECORD_TEXT_FIELDS}))),
        text -> text IS NULL OR schema_of_variant(text) IN ('STRING', 'VOID')))"""


def read_page_files(spark: SparkSession, folder: str, request_id: int) -> DataFrame:
    """Read the files in ``folder`` as the response pages of a single request."""
    request_id_col = F.lit(request_id).cast("long")
    return read_texts(spark, folder).select(
        F.xxhash64(request_id_col, "path").alias("page_id"),
        request_id_col.alias("request_id"),
        F.col("text").alias("body"),
    )


def parse_pages(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse each page into typed ``records``, passing through ``page_id``, ``request_id`` and any ``extra_cols``.

    A page is readable if it is a single JSON object whose ``data`` is an array of records that match the schema.
    Otherwise ``records`` is null and ``unreadable_body`` holds the raw response body.
    """
    is_readable = (
        f"{_IS_ONE_DOCUMENT} AND {_HAS_ONLY_OBJECTS} AND {_TEXT_FIELDS_ARE_STRINGS}"
    )
    return (
        pages.withColumn(
            "parsed",
            F.from_json(
                F.expr(_BODY_WITH_SENTINEL), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS
            ),
        )
        .selectExpr("*", "get(parsed.pages, 0).data AS data")
        .selectExpr("*", f"if({is_readable}, data, NULL) AS records")
        .selectExpr(
            "page_id",
            "request_id",
            *extra_cols,
            "records",
            "if(records IS NULL, body, NULL) AS unreadable_body",
        )
    )


def find_unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that failed to parse, with their raw bodies."""
    return parsed.filter(F.isnull("records")).select(
        "page_id", "request_id", F.col("unreadable_body").alias("body")
    )


def explode_series_records(parsed: DataFrame) -> DataFrame:
    """Explode readable pages into one row per record, with a one-based ``record_no``."""
    return _unnest(parsed.drop("unreadable_body"), "records", "record_no")


def explode_yearly_points(records: DataFrame) -> DataFrame:
    """Explode records into one row per yearly data point, with a one-based ``point_no``."""
    return _unnest(records, "emissions", "point_no")


def _unnest(df: DataFrame, array_col: str, position_col: str) -> DataFrame:
    other_cols = [name for name in df.columns if name != array_col]
    # An inner explode makes the optimizer add a "not empty" filter that would parse every page again.
    return (
        df.select(*other_cols, F.posexplode_outer(array_col).alias("index", "element"))
        .filter(F.isnotnull("index"))
        .select(
            *other_cols,
            (F.col("index") + 1).cast("long").alias(position_col),
            "element.*",
        )
    )
