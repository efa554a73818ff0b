"""Load a single delivery directly from its files, e.g. when triggered by a scheduler or a storage event."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row

from crosstally import schemas
from crosstally.loads import cw, fao, generations
from crosstally.sources.csv_files import build_upload_events, parse_files
from crosstally.sources.json_pages import read_page_files
from crosstally.storage.files import FileEntry, Location
from crosstally.workspace import Workspace


def load_response(
    workspace: Workspace,
    pages_dir: str,
    start: int | None = None,
    end: int | None = None,
    regions: Sequence[str] | None = None,
    received_at: datetime | None = None,
) -> Row:
    """Load one CW response from its JSON page files, and return the request's outcome.

    ``start`` and ``end`` default to the year of ``received_at``, which defaults to now. If ``regions`` is omitted,
    all countries are loaded.
    """
    received_at = received_at or datetime.now(UTC)
    request_id = int(received_at.timestamp() * 1_000_000)
    request = (request_id, received_at, start, end, list(regions or ()))
    requests = workspace.spark.createDataFrame([request], schemas.CW_REQUESTS)
    return cw.load(
        workspace,
        requests,
        read_page_files(workspace.spark, pages_dir, request_id),
        revocably=True,
    ).first()


def load_export(workspace: Workspace, bucket: str, file_name: str) -> Row:
    """Load one FAO export, and return its outcome. The file's modification time is used as the upload timestamp.

    ``bucket`` is a directory or an object store bucket URL.
    """
    file = Location(workspace.spark, f"{bucket.rstrip('/')}/{file_name}")
    if not (file.exists() and file.is_file()):
        raise FileNotFoundError(f"There is no file {file_name} in {bucket}.")
    return load_files(workspace, bucket, list(file.files())).first()


def load_files(
    workspace: Workspace, bucket: str, files: Sequence[FileEntry]
) -> DataFrame:
    """Load the given files from a bucket, and return their outcomes."""
    lines = fao.materialize_lines(parse_files(workspace.spark, bucket, files))
    return generations.load(
        workspace, build_upload_events(workspace.spark, bucket, files), lines
    )
