"""Jobs that load deliveries or expose a single step of a load.

These jobs read deliveries already ingested into tables; :mod:`crosstally.loads.single` loads one from its files.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.loads import cw, fao, fao_calculated, fao_lines, history
from crosstally.loads.target import create_if_absent
from crosstally.session import run_concurrently
from crosstally.sources.csv_exports import (
    EXPORT_FIELDS,
    parse_uploads,
    find_unreadable_files,
)
from crosstally.sources.json_pages import parse_pages, find_unreadable_pages
from crosstally.storage.scratch import materialize
from crosstally.storage.warehouse import Layer, Warehouse
from crosstally.workspace import Workspace


def cw_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: int | None = None,
    end: int | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the responses to all CW requests into the target table by series and year, and return the table.

    If given, ``start``, ``end`` and ``regions`` override each request's own filters.
    """
    workspace = Workspace(spark, data_dir, warehouse)
    cw.load(
        workspace,
        cw.override_filters(workspace["cw_requests"], start, end, regions),
        workspace["cw_pages"],
    )
    return workspace["cw_data"]


def cw_first_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the CW table from the responses alone, or merge into it if it already exists in the warehouse."""
    workspace = Workspace(spark, data_dir, warehouse)
    create_if_absent(workspace, cw.MERGE_RULE)
    return cw_load(spark, data_dir, workspace.warehouse)


def fao_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    bucket: str | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Upsert the uploaded CSV exports into the FAO table, all-or-nothing per file, and return the table.

    Loads all uploads unless filtered by ``bucket`` or ``file_name``.
    """
    workspace = Workspace(spark, data_dir, warehouse)
    uploads = workspace["fao_uploads"]
    if bucket is not None:
        uploads = uploads.filter(F.col("bucket_name") == bucket)
    if file_name is not None:
        uploads = uploads.filter(F.col("file_name") == file_name)
    fao.load(workspace, fao.read_lines(uploads))
    return workspace["fao_data"]


def fao_bulk_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the FAO table from the full archive, as if its files were loaded sequentially."""
    workspace = Workspace(spark, data_dir, warehouse)
    fao.backfill(workspace, workspace["fao_rows"])
    return workspace["fao_data"]


def fao_first_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the FAO table from the archive alone, or merge into it if it already exists in the warehouse."""
    workspace = Workspace(spark, data_dir, warehouse)
    create_if_absent(workspace, fao.MERGE_RULE)
    return fao_bulk_merge(spark, data_dir, workspace.warehouse)


def cw_page_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse the JSON pages into one typed row per series record. Unreadable pages go to a quarantine table."""
    workspace = Workspace(spark, data_dir, warehouse)
    parsed = materialize(parse_pages(workspace["cw_pages"]))
    workspace.warehouse.publish_table(
        Layer.LOADING, "cw_unreadable_pages", find_unreadable_pages(parsed)
    )
    return cw.extract_page_records(parsed)


def cw_staged_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the flattened, filtered rows of every response to the staging table."""
    workspace = Workspace(spark, data_dir, warehouse)
    staged = cw.staged_rows(
        workspace["cw_requests"], materialize(parse_pages(workspace["cw_pages"]))
    )
    return workspace.warehouse.publish_table(Layer.LOADING, cw.STAGING_TABLE, staged)


def cw_rejected_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write CW rows with a missing required field to a quarantine table."""
    workspace = Workspace(spark, data_dir, warehouse)
    rejected = cw.get_rejected_rows(parse_pages(workspace["cw_pages"])).drop(
        "request_id"
    )
    return workspace.warehouse.publish_table(
        Layer.LOADING, "cw_rejected_rows", rejected
    )


def cw_request_outcomes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each request's resolved year range and whether a load accepts or rejects its response."""
    workspace = Workspace(spark, data_dir, warehouse)
    requests = workspace["cw_requests"]
    parsed = materialize(parse_pages(workspace["cw_pages"]))
    return cw.build_request_outcomes(requests, parsed, cw.staged_rows(requests, parsed))


def cw_unanswered_regions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find requested countries that returned no data, with a suggested code for likely misspellings."""
    workspace = Workspace(spark, data_dir, warehouse)
    staged = cw.staged_rows(
        workspace["cw_requests"], materialize(parse_pages(workspace["cw_pages"]))
    )
    return cw.find_missing_regions(
        workspace["cw_requests"], staged, workspace["countries"]
    )


def cw_label_conflicts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find series whose incoming country or sector differs from the one in the merged table."""
    workspace = Workspace(spark, data_dir, warehouse)
    staged = cw.get_accepted_rows(workspace["cw_requests"], workspace["cw_pages"])
    return history.find_label_conflicts(workspace["cw_data"], staged, cw.MERGE_RULE)


def cw_revision_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return every delivered version of each CW value with its validity period and revision amount."""
    workspace = Workspace(spark, data_dir, warehouse)
    return history.build_revision_history(
        cw.get_accepted_rows(workspace["cw_requests"], workspace["cw_pages"]),
        cw.MERGE_RULE,
    )


def cw_merge_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the inserts, updates and value-changing updates of each accepted request."""
    workspace = Workspace(spark, data_dir, warehouse)
    staged = cw.get_accepted_rows(workspace["cw_requests"], workspace["cw_pages"])
    return history.build_merge_report(workspace["cw_data"], staged, cw.MERGE_RULE)


def fao_csv_read(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse the uploaded CSV exports into typed lines. Unreadable files are skipped entirely and logged in a table."""
    workspace = Workspace(spark, data_dir, warehouse)
    lines = materialize(parse_uploads(workspace["fao_uploads"]))
    unreadable = workspace.warehouse.publish_table(
        Layer.LOADING, "fao_unreadable_files", find_unreadable_files(lines)
    )
    readable = lines.filter(F.col("line_no") > 0).join(
        unreadable, "file_id", "left_anti"
    )
    return readable.select(
        F.col("file_id").alias("upload_id"), "line_no", *EXPORT_FIELDS
    )


def fao_unreadable_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the first error and its location for each unreadable upload, so that the sender can fix it."""
    uploads = Workspace(spark, data_dir, warehouse)["fao_uploads"]
    return find_unreadable_files(parse_uploads(uploads)).withColumnRenamed(
        "file_id", "upload_id"
    )


def fao_upload_outcomes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report whether a load accepts or skips each uploaded file, and why."""
    lines = fao.read_lines(Workspace(spark, data_dir, warehouse)["fao_uploads"])
    outcomes = fao.build_file_outcomes(
        lines, fao_calculated.build_calculated_entries(lines)
    )
    return outcomes.withColumnRenamed("file_id", "upload_id").drop(
        "upload_timestamp_utc"
    )


def fao_transform(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each archived export's CO2 equivalents and five calculated items to the staging table."""
    workspace = Workspace(spark, data_dir, warehouse)
    exports = fao.transform_archive(workspace["fao_rows"])
    staged, _ = run_concurrently(
        spark,
        lambda: fao.stage(workspace, exports),
        lambda: fao.log_warnings(exports.outcomes),
    )
    return staged


def fao_calculated_entries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return every calculated item in the archive with its input values, for traceability."""
    exports = fao.transform_archive(Workspace(spark, data_dir, warehouse)["fao_rows"])
    entries = exports.calculated.join(
        exports.files(codes.LOADED), "file_id", "left_semi"
    )
    return entries.select(
        "file_id",
        "area_code",
        "item_code",
        "year",
        "total_value",
        "parts",
        "parts_value",
        "value",
    )


def fao_extract_pairs(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pairs: Iterable[tuple[int, int]] = codes.RETAIL_GAS_PAIRS,
) -> DataFrame:
    """Label the archive's lines as extracted or remaining, based on the (item, element) ``pairs``."""
    return fao_lines.label_by_item_element(
        Workspace(spark, data_dir, warehouse)["fao_rows"], pairs
    )


def fao_unit_warnings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find archived exports that contain values in units other than kilotons."""
    return fao_lines.summarize_unit_warnings(
        Workspace(spark, data_dir, warehouse)["fao_rows"]
    )


def fao_rejected_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write archived lines with a missing or duplicate merge key to a quarantine table."""
    workspace = Workspace(spark, data_dir, warehouse)
    lines = workspace["fao_rows"]
    rejected = fao_lines.find_rejected_lines(
        lines, materialize(fao_lines.find_files_with_duplicate_keys(lines))
    )
    return workspace.warehouse.publish_table(
        Layer.LOADING, "fao_rejected_lines", rejected
    )


def fao_merge_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the inserts, updates and value-changing updates of each archived export."""
    workspace = Workspace(spark, data_dir, warehouse)
    staged = fao.transform_archive(workspace["fao_rows"]).rows()
    return history.build_merge_report(workspace["fao_data"], staged, fao.MERGE_RULE)


def fao_revision_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return every archived version of each FAO value with its validity period and revision amount."""
    staged = fao.transform_archive(
        Workspace(spark, data_dir, warehouse)["fao_rows"]
    ).rows()
    return history.build_revision_history(staged, fao.MERGE_RULE)


def fao_superseded_exports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the rows of each archived export that are still current, to find exports that a backfill can skip."""
    exports = fao.transform_archive(Workspace(spark, data_dir, warehouse)["fao_rows"])
    loaded = exports.outcomes.filter(F.col("status") == codes.LOADED).select(
        "file_id", "rows_loaded"
    )
    return history.with_current_row_counts(loaded, exports.rows(), fao.MERGE_RULE)
