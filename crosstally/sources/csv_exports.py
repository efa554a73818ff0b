"""Parse CSV exports from the fao publisher, resolving columns by header name.

Spark's file reader applies one column order to all files and cannot read text stored in a column.
Each export is therefore split into records, which are parsed with ``from_csv`` if the file has the declared layout.
Other files use a slower fallback that splits each record with a regex and selects its fields by position.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

from crosstally.functions.measures import nan_to_null
from crosstally.functions.sql_text import literal_sql
from crosstally.operators.crowds import repartition_by_size, split_skewed_rows
from crosstally.schemas import EXPORT_COLUMNS

EXPORT_FIELDS = [name for _, name, _ in EXPORT_COLUMNS]
_FILE_COLUMNS = ["file_id", "file_name", "uploaded_at", "deliveries"]
_CHUNK_KEYS = ["file_id", "first_line_no"]
CHUNK_RECORDS = 10_000
# Target bytes of text sorted per task, and the maximum number of duplicates of a chunk sent to one task.
TEXT_PER_TASK = 100_000_000
COPIES_PER_TASK = 50

# Possessive quantifiers keep matching linear in time and constant in stack depth for fields of any length.
_FIELD = r'(?:(?:"[^"]*")++|(?!")(?:[^,\r\n]+|\r(?!\n))*+)'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_BLANK_LINE = r"[ \t\r]*+(?:\n|\z)"
_RECORD_PREFIX = rf"\G(?:{_BYTE_ORDER_MARK})?+(?:{_BLANK_LINE})*+(?!\z)"
# If quotes are unbalanced, the remaining text matches outside the capture group and yields an empty record.
_RECORD = rf"{_RECORD_PREFIX}(?:({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)|(?s:.++))"
ENDS_IN_QUOTES = rf'\A(?:{_FIELD},)*+(?:"[^"]*")*+"[^"]*+\z'
_DECIMAL = r"(?i)^\s*+(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|nan)\s*+$"

_STRING_SCHEMA = ", ".join(f"{name} string" for name in (*EXPORT_FIELDS, "misfit"))
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
# from_csv fails the job on a record with more than 20,480 fields, and treats U+0000 and U+FFFF as special characters.
_FROM_CSV_COMPATIBLE = r"\A[^\x00\x{FFFF}]{1,20000}+\z"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each distinct upload into one typed row per record, plus a header row with ``line_no`` 0.

    Every row includes its file metadata (``file_id``, ``file_name``, ``uploaded_at``) and the file's delivery count
    (``deliveries``). ``defect`` holds the record's parse error, if any; a single defect makes the file unreadable.
    """
    return parse_chunks(_build_distinct_chunks(uploads))


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping blank lines. Unbalanced quotes end the array with an empty record."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse chunks into the output schema of :func:`parse_uploads`.

    Each input row holds consecutive ``records`` along with their ``first_line_no`` and ``header_record``.
    """
    return nan_to_null(
        _with_named_fields(_explode_records(chunks))
        # The generator blocks predicate pushdown, which would make a later filter parse the record once per column.
        .withColumn("text", F.explode_outer(F.array("text")))
        .selectExpr(
            "*",
            *(
                f"{_cast_sql(f'text.{name}', dtype)} AS {name}"
                for _, name, dtype in EXPORT_COLUMNS
            ),
        )
        .selectExpr(
            *_FILE_COLUMNS, "line_no", f"{_defect_sql()} AS defect", *EXPORT_FIELDS
        )
    )


def normalize_archive_lines(archive: DataFrame) -> DataFrame:
    """Conform already parsed archive lines to the output schema of :func:`parse_uploads`."""
    null_str = F.lit(None).cast("string")
    return archive.withColumns(
        {"file_name": null_str, "deliveries": F.lit(1).cast("long"), "defect": null_str}
    )


def find_unreadable_files(lines: DataFrame) -> DataFrame:
    """Return one row per unreadable file, with its first defect and the number of defective records."""
    return (
        lines.filter(F.isnotnull("defect"))
        .groupBy("file_id", "file_name")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("defect", "line_no").alias("defect"),
            F.count("*").alias("defective_lines"),
        )
    )


def _build_distinct_chunks(uploads: DataFrame) -> DataFrame:
    """Split uploads into deduplicated chunks of ``records``, each with its ``first_line_no`` and ``header_record``.

    Chunking first lets the deduplication shuffle also distribute the parsing of a large file across many tasks.

    Deduplication sorts a task's entire input, and one split of a compressed file can hold gigabytes of text. A large
    batch is therefore repartitioned by size first, except for heavily duplicated uploads that would skew a partition.
    """
    num_bytes = uploads.agg(F.sum(F.octet_length("csv_text"))).first()[0] or 0
    if num_bytes <= TEXT_PER_TASK:
        return _deduplicate_chunks(_split_into_chunks(uploads))
    regular, skewed = split_skewed_rows(uploads, ["upload_id"], COPIES_PER_TASK)
    chunks = _deduplicate_chunks(
        repartition_by_size(
            _split_into_chunks(regular), _CHUNK_KEYS, num_bytes, TEXT_PER_TASK
        )
    )
    return (
        chunks
        if skewed is None
        else chunks.unionByName(_deduplicate_chunks(_split_into_chunks(skewed)))
    )


def _split_into_chunks(uploads: DataFrame) -> DataFrame:
    return (
        uploads.withColumn("records", split_records(F.col("csv_text")))
        .selectExpr(
            "*",
            "upload_id AS file_id",
            "coalesce(get(records, 0), '') AS header_record",
            f"explode_outer(sequence(0, greatest(size(records) - 1, 0), {CHUNK_RECORDS})) AS first_line_no",
        )
        .withColumn(
            "records", F.expr(f"slice(records, first_line_no + 1, {CHUNK_RECORDS})")
        )
    )


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    agg_exprs = (
        F.any_value(name).alias(name)
        for name in ("file_name", "uploaded_at", "header_record", "records")
    )
    return chunks.groupBy(_CHUNK_KEYS).agg(F.count("*").alias("deliveries"), *agg_exprs)


def _explode_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per ``record``, with header metadata.

    The metadata is the header's ``width``, the ``is_declared_layout`` flag, the positions of the declared columns
    (``places``) and the names of any that are missing (``absent``).
    """
    expected_sql = f"array({', '.join(literal_sql(header_name) for header_name, _, _ in EXPORT_COLUMNS)})"
    return (
        chunks.withColumn("header", _split_fields("header_record"))
        .selectExpr(
            "*",
            "size(header) AS width",
            f"header <=> {expected_sql} AS is_declared_layout",
            f"transform({expected_sql}, heading -> int(array_position(header, heading)) - 1) AS places",
            f"array_join(array_except({expected_sql}, header), ', ') AS absent",
        )
        .selectExpr("*", "posexplode_outer(records) AS (index, record)")
        .selectExpr("*", "bigint(first_line_no + coalesce(index, 0)) AS line_no")
    )


def _with_named_fields(records: DataFrame) -> DataFrame:
    """Add each data record's fields as a ``text`` struct, which is null or has ``misfit`` set on a header mismatch."""
    use_from_csv = F.col("is_declared_layout") & F.col("record").rlike(
        _FROM_CSV_COMPATIBLE
    )
    fields_sql = ", ".join(
        f"fields[places[{index}]] AS {name}" for index, name in enumerate(EXPORT_FIELDS)
    )
    text = (
        F.when(F.expr("line_no = 0 OR absent <> ''"), None)
        .when(F.isnull("fields"), F.from_csv("record", _STRING_SCHEMA, _CSV_OPTIONS))
        .when(
            F.size("fields") == F.col("width"),
            F.expr(f"struct({fields_sql}, string(NULL) AS misfit)"),
        )
    )
    return records.withColumn(
        "fields", F.when(~use_from_csv, _split_fields("record"))
    ).withColumn("text", text)


def _split_fields(record_col: str) -> Column:
    """Split a record into unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(
            F.concat(record_col, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
        ),
        unquote,
    )


def _cast_sql(text: str, kind: DataType) -> str:
    cast_expr = f"try_cast({text} AS {kind.simpleString()})"
    # Without the regex check, Spark would also accept "5d", "0x1p3" and "Infinity" as doubles.
    return (
        f"if({text} RLIKE r'{_DECIMAL}', {cast_expr}, NULL)"
        if kind == DoubleType()
        else cast_expr
    )


def _defect_sql() -> str:
    numeric_checks = " ".join(
        f"WHEN {name} IS NULL AND text.{name} IS NOT NULL THEN '{header_name} is not a number'"
        for header_name, name, dtype in EXPORT_COLUMNS
        if dtype != StringType()
    )
    return f"""CASE
        WHEN line_no = 0 AND absent <> '' THEN concat('no column ', absent)
        WHEN line_no = 0 OR absent <> '' THEN NULL
        WHEN text IS NULL OR text.misfit IS NOT NULL THEN 'the fields do not fit the header'
        {numeric_checks} END"""
