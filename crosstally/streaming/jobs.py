"""Streaming jobs that process all available input and then stop.

When rerun with the same warehouse, a job resumes from its checkpoint and reads only new files.
``files_per_batch`` limits the number of input files per micro-batch. Setting ``every`` to a trigger interval,
such as ``"1 minute"``, keeps the job running and polling for new input.
"""

from pyspark.sql import DataFrame, SparkSession

from crosstally.loads import generations
from crosstally.models import staging
from crosstally.storage.warehouse import Warehouse
from crosstally.streaming import deliveries, monitors
from crosstally.workspace import Workspace


def cw_request_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge the response to each incoming CW load request into the stored table, and return the table."""
    workspace = Workspace(spark, data_dir, warehouse)
    requests, pages = (
        workspace.stream(table_name, files_per_batch)
        for table_name in ("cw_requests", "cw_pages")
    )
    deliveries.load_requests(workspace, requests, pages, every).awaitTermination()
    return workspace["cw_data"]


def cw_page_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Accumulate each request's pages, and keep its response in the stored table only while it has no page gaps.

    Returns the table with each value's source request and that request's page count.
    """
    workspace = Workspace(spark, data_dir, warehouse)
    deliveries.accumulate_pages(
        workspace, workspace.stream("cw_pages", files_per_batch), every
    ).awaitTermination()
    return deliveries.read_cw_data_with_lineage(workspace)


def fao_arrival_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Transform and merge each uploaded export as it arrives, and return the stored FAO table."""
    workspace = Workspace(spark, data_dir, warehouse)
    deliveries.load_uploads(
        workspace, workspace.stream("fao_uploads", files_per_batch), every
    ).awaitTermination()
    return workspace["fao_data"]


def fao_reupload_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Reload an export whenever its file name is reused, and log what each new version adds, changes and omits.

    Reads upload events from the data directory, or watches ``bucket`` if one is given. Returns the generation log.
    """
    workspace = Workspace(spark, data_dir, warehouse)
    if bucket:
        deliveries.watch_bucket(
            workspace, bucket, every, files_per_batch or deliveries.FILES_PER_LOAD
        )
    else:
        deliveries.load_generations(
            workspace, workspace.stream("fao_uploads", files_per_batch), every
        ).awaitTermination()
    return generations.read_generation_log(workspace.warehouse)


def comparison_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the CW and FAO yearly totals and their difference from two independent streams."""
    workspace = Workspace(spark, data_dir, warehouse)
    cw_totals = staging.get_cw_totals(
        workspace.stream("cw_data", files_per_batch), workspace["cw_items"]
    )
    fao_totals = staging.get_fao_totals(
        workspace.stream("fao_data", files_per_batch),
        workspace["fao_items"],
        workspace["countries"],
    )
    return monitors.YEARLY_COMPARISON.run(
        staging.union_totals(cw_totals, fao_totals), workspace.warehouse, every
    )


def export_reconciliation_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Reconcile agriculture and land use totals with their components as each export's lines arrive, before merging."""
    workspace = Workspace(spark, data_dir, warehouse)
    lines = monitors.select_lines_to_check(
        workspace.stream("fao_rows", files_per_batch), workspace["fao_items"]
    )
    return monitors.EXPORT_CHECKS.run(lines, workspace.warehouse, every)


def upload_activity_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track daily metrics for incoming export lines: volume, in-scope lines, unexpected units and missing values."""
    workspace = Workspace(spark, data_dir, warehouse)
    lines = monitors.classify_lines(workspace.stream("fao_rows", files_per_batch))
    return monitors.UPLOAD_ACTIVITY.run(lines, workspace.warehouse, every)
