"""Streaming ingestion of CW responses and FAO exports.

Each micro-batch uses the regular batch load. Its merge is idempotent and independent of arrival order,
so no watermark is needed and late data is never dropped.
"""

import time
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosstally import schemas
from crosstally.functions.measures import nan_to_null
from crosstally.functions.sql_text import in_sql, literal_sql
from crosstally.loads import cw, fao, generations
from crosstally.loads.single import load_files
from crosstally.loads.target import create_if_absent
from crosstally.operators.joins import join_null_safe, prevent_large_broadcast
from crosstally.operators.merge import UPDATED_BY
from crosstally.sources.json_pages import parse_pages
from crosstally.storage.files import Location
from crosstally.storage.logs import KeyedLog
from crosstally.storage.scratch import materialize, short_lived_steps
from crosstally.storage.warehouse import Layer
from crosstally.streaming.batches import start_foreach_batch
from crosstally.workspace import Workspace

FILES_PER_LOAD = 10_000


def load_requests(
    workspace: Workspace,
    requests: DataFrame,
    pages: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Load the available response pages for each new request, and reload the request when another page arrives."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # The range filter is pushed down to the Parquet scans, which then skip the files of older requests.
        min_request_id, max_request_id = batch_df.agg(
            F.min("request_id"), F.max("request_id")
        ).first()
        affected_ids = materialize(batch_df.select("request_id").distinct())

        def read_affected_rows(table_name: str) -> DataFrame:
            return (
                workspace[table_name]
                .filter(F.col("request_id").between(min_request_id, max_request_id))
                .join(affected_ids, "request_id", "left_semi")
            )

        new_requests = batch_df.filter(F.isnotnull("received_at"))
        requests_to_reload = read_affected_rows("cw_requests").join(
            new_requests, "request_id", "left_anti"
        )
        cw.load(
            workspace,
            materialize(new_requests.unionByName(requests_to_reload)),
            read_affected_rows("cw_pages"),
            revocably=True,
        )

    events = requests.unionByName(pages.select("request_id"), allowMissingColumns=True)
    return start_foreach_batch(
        events, process_batch, workspace.warehouse, "cw_requests", every
    )


def accumulate_pages(
    workspace: Workspace, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Store each new page of a known request, and revalidate that request against all its pages received so far.

    A request is held while any page number from 1 to its maximum is missing. There is no last-page marker, so even a
    loaded request can later be held or rejected, in which case its changes are rolled back.
    """
    page_log = KeyedLog(
        workspace.warehouse, Layer.LOADING, "cw_gathered_pages", "request_id", "page_id"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        requests = materialize(
            workspace["cw_requests"].join(batch_df, "request_id", "left_semi")
        )
        page_log.record(
            parse_pages(batch_df.join(requests, "request_id", "left_semi"), "page_no")
        )
        parsed_pages = materialize(page_log.read(requests))
        valid_page_no = F.when(F.col("page_no") >= 1, F.col("page_no"))
        is_complete = F.count_distinct(valid_page_no).eqNullSafe(F.max(valid_page_no))
        completeness_df = parsed_pages.groupBy("request_id").agg(
            is_complete.alias("whole")
        )
        cw.load_parsed(
            workspace,
            requests,
            parsed_pages,
            revocably=True,
            held=completeness_df.filter("NOT whole"),
        )

    return start_foreach_batch(
        pages, process_batch, workspace.warehouse, "cw_pages", every
    )


def read_cw_data_with_lineage(workspace: Workspace) -> DataFrame:
    """Return the stored CW table with each value's source ``request_id`` and that request's number of ``pages``."""
    stored_df = create_if_absent(
        workspace, cw.MERGE_RULE, workspace.supplied_path("cw_data")
    ).read()
    lineage_df = nan_to_null(stored_df).select(
        *schemas.CW_DATA.names, F.col(UPDATED_BY).alias("request_id")
    )
    request_log = KeyedLog(
        workspace.warehouse, Layer.LOADING, cw.REQUEST_LOG, "request_id"
    )
    if not request_log.exists():
        return lineage_df.withColumn("pages", F.lit(None).cast("long"))
    return join_null_safe(
        lineage_df,
        prevent_large_broadcast(request_log.read().select("request_id", "pages")),
        ["request_id"],
        "left",
    )


def load_uploads(
    workspace: Workspace, uploads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load each FAO export as it arrives."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        fao.load(workspace, fao.read_lines(batch_df))

    return start_foreach_batch(
        uploads, process_batch, workspace.warehouse, "fao_uploads", every
    )


def load_generations(
    workspace: Workspace, uploads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load each FAO export as it arrives, and log how it differs from the previous file of the same name."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        generations.load(workspace, batch_df, fao.read_lines(batch_df))

    return start_foreach_batch(
        uploads, process_batch, workspace.warehouse, "fao_generations", every
    )


def watch_bucket(
    workspace: Workspace,
    bucket: str,
    every: str | None = None,
    files_per_load: int = FILES_PER_LOAD,
) -> None:
    """Load new and overwritten files under ``bucket``, either once or by polling at the interval ``every``.

    Spark's file source tracks files by path only, and skips empty files and certain file names, so the bucket is listed
    directly, in chunks. The generation log serves as the checkpoint: it is written last in each load.
    """
    poll_seconds = (
        every
        and workspace.spark.sql(f"SELECT INTERVAL {literal_sql(every)}")
        .first()[0]
        .total_seconds()
    )
    while True:
        listing = Location(workspace.spark, bucket).files()
        while files_by_id := {
            file.identity: file for file in islice(listing, files_per_load)
        }:
            processed_df = generations.read_generation_log(workspace.warehouse).filter(
                in_sql("upload_id", files_by_id)
            )
            if new_ids := files_by_id.keys() - {
                row.upload_id for row in processed_df.select("upload_id").collect()
            }:
                with short_lived_steps():
                    load_files(
                        workspace,
                        bucket,
                        [files_by_id[upload_id] for upload_id in new_ids],
                    )
        if not every:
            return
        time.sleep(poll_seconds)
