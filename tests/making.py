"""Helpers for building small input tables. All values, names and files are synthetic test data."""

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstally.schemas import EXPORT_COLUMNS
from crosstally.workspace import TABLES

HEADER_TO_COLUMN = {header: name for header, name, _ in EXPORT_COLUMNS}


def day(offset_days: float) -> datetime:
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Append a Parquet file to each given table and create any other missing tables as empty."""
    for name, (stored_name, schema) in TABLES.items():
        path = Path(folder, f"{stored_name}.parquet")
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            # Spark ignores hidden files, so writing then renaming keeps a running stream from reading a partial file.
            pq.write_table(
                _to_arrow_table(tables.get(name, ()), schema), path / ".draft"
            )
            (path / ".draft").rename(path / f"{uuid4().hex}.parquet")
    return str(folder)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_export_row(
    item_code: int | None,
    value: float | None,
    element_code: int | None = 723113,
    **overrides,
) -> dict:
    """Build an export row from default values and the given overrides."""
    defaults = {
        "domain_code": "GT",
        "area_code": 124,
        "year": 2020,
        "source_code": 3050,
        "unit": "kt",
        "flag": "E",
    }
    return (
        defaults
        | {"item_code": item_code, "value": value, "element_code": element_code}
        | overrides
    )


def make_archive_rows(
    file_id: int, lines: Iterable[dict], uploaded_at: datetime | None = None
) -> list[dict]:
    """Build the archive rows for one file by adding file metadata and line numbers to `lines`."""
    file_metadata = {"file_id": file_id, "uploaded_at": uploaded_at or day(file_id)}
    return [
        file_metadata | {"line_no": line_no} | line
        for line_no, line in enumerate(lines, 1)
    ]


def make_csv_text(
    lines: Iterable[dict], headers: Sequence[str] = tuple(HEADER_TO_COLUMN), **dialect
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n"} | dialect)
    writer.writerow(headers)
    writer.writerows(
        [line.get(HEADER_TO_COLUMN.get(header)) for header in headers] for line in lines
    )
    return buffer.getvalue()


def make_upload(
    upload_id: int, content: str | Iterable[dict], uploaded_at: datetime | None = None
) -> tuple:
    text = content if isinstance(content, str) else make_csv_text(content)
    return (
        upload_id,
        "exports",
        f"export_{upload_id}.csv",
        uploaded_at or day(upload_id),
        text,
    )


def make_series(series_id: int | None, values: dict, **overrides) -> dict:
    """Build an emissions time series record for an API response page."""
    defaults = {
        "iso_code3": "AAA",
        "data_source": "Climate Watch",
        "sector": "Energy",
        "gas": "All GHG",
        "unit": "Mt",
    }
    emissions = [{"year": year, "value": value} for year, value in values.items()]
    return {"id": series_id, "emissions": emissions} | defaults | overrides


def make_page(
    page_id: int, request_id: int, content: str | list[dict] | None, page_no: int = 1
) -> tuple:
    body = (
        json.dumps({"data": content, "meta": {}})
        if isinstance(content, list)
        else content
    )
    return page_id, request_id, page_no, body


def corrupt_text(text: str, rng: Random, noise_fragments: Sequence[str]) -> str:
    """Randomly insert, delete or replace a substring of `text`."""
    start = rng.randrange(len(text) + 1)
    return (
        text[:start]
        + rng.choice(["", *noise_fragments])
        + text[start + rng.choice([0, 0, 1, 3, len(text)]) :]
    )


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
