"""Load FAO CSV exports into the target table, keyed by area, item and year.

Any number of files can be processed in one batch. ``file_id`` is part of every grouping key, so each file is
transformed independently and is loaded or skipped as a whole.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally import codes, schemas
from crosstally.loads import fao_lines
from crosstally.loads.fao_calculated import build_calculated_entries, build_table_rows
from crosstally.loads.target import merge_into_target, record
from crosstally.operators.merge import UPDATED_AT, MergeRule
from crosstally.operators.required import conform_to_schema
from crosstally.operators.year_masks import count_rows_and_flag_duplicates
from crosstally.session import run_concurrently
from crosstally.sources.csv_exports import (
    normalize_archive_lines,
    parse_uploads,
    find_unreadable_files,
)
from crosstally.storage.scratch import materialize
from crosstally.storage.warehouse import Layer
from crosstally.workspace import Workspace

logger = logging.getLogger(__name__)

MERGE_RULE = MergeRule(
    "fao_data",
    schemas.FAO_DATA,
    ("area_code", "item_code", "year"),
    "file_id",
    "upload",
)
ARCHIVE_RULE = replace(MERGE_RULE, channel="archive")
STAGING_TABLE = "fao_data_stg"

_DESCRIPTION_COLUMNS = (
    "domain_name",
    "area_name",
    "element_name",
    "item_name",
    "source_name",
    "flag_description",
)


@dataclass(frozen=True)
class TransformedExports:
    """The result of transforming a batch of files: source lines, calculated entries and per-file outcomes."""

    lines: DataFrame
    calculated: DataFrame
    outcomes: DataFrame

    def rows(self) -> DataFrame:
        """Return the target table rows from the accepted files, each with its ``file_id``."""
        accepted_rows = build_table_rows(self.lines, self.calculated).join(
            self.files(codes.LOADED), "file_id"
        )
        return conform_to_schema(accepted_rows, schemas.FAO_DATA, "file_id")

    def files(self, status: str) -> DataFrame:
        """Return the id and update timestamp of each file with the given status."""
        return self.outcomes.filter(F.col("status") == status).select(
            "file_id", UPDATED_AT
        )


def read_lines(uploads: DataFrame) -> DataFrame:
    """Parse uploads once and materialize the columns needed for loading."""
    return materialize_lines(parse_uploads(uploads))


def materialize_lines(parsed_lines: DataFrame) -> DataFrame:
    """Materialize parsed lines, dropping the columns not needed for loading."""
    return materialize(parsed_lines.drop("year_code", *_DESCRIPTION_COLUMNS))


def transform(lines: DataFrame) -> TransformedExports:
    """Calculate the derived items and determine each file's load status."""
    calculated = materialize(build_calculated_entries(lines))
    return TransformedExports(
        lines, calculated, materialize(build_file_outcomes(lines, calculated))
    )


def transform_archive(archive: DataFrame) -> TransformedExports:
    """Like :func:`transform`, but in two scans: one copies the needed rows and columns, and one aggregates per file."""
    relevant_lines = fao_lines.materialize_relevant_lines(archive)
    calculated = materialize(build_calculated_entries(relevant_lines))
    return TransformedExports(
        relevant_lines,
        calculated,
        materialize(
            build_file_outcomes(
                normalize_archive_lines(archive), calculated, relevant_lines
            )
        ),
    )


def build_file_outcomes(
    lines: DataFrame, calculated: DataFrame, relevant_lines: DataFrame | None = None
) -> DataFrame:
    """Return one row per file with its line and row counts and its status: loaded, or the reason it was skipped.

    Target rows are built from ``relevant_lines`` if provided, otherwise from ``lines``.
    """
    file_stats = lines.groupBy("file_id", "file_name", "deliveries").agg(
        F.max("uploaded_at").alias(UPDATED_AT),
        F.bool_and(F.isnull("defect")).alias("readable"),
        F.count_if(F.col("line_no") > 0).alias("lines_read"),
        (F.count_if(fao_lines.has_unexpected_unit()) > 0).alias("unit_warning"),
    )
    key_stats = count_rows_and_flag_duplicates(
        build_table_rows(relevant_lines or lines, calculated),
        "file_id",
        ["area_code", "item_code"],
    )
    is_readable = F.col("readable")
    status = (
        F.when(~is_readable, codes.UNREADABLE)
        .when(F.col("repeats"), codes.REPEATED_KEY)
        .when(F.isnull("rows"), codes.EMPTY)
        .otherwise(codes.LOADED)
    )
    return file_stats.join(key_stats, "file_id", "left").select(
        "file_id",
        "file_name",
        UPDATED_AT,
        "deliveries",
        F.when(is_readable, F.col("lines_read")).otherwise(0).alias("lines_read"),
        status.alias("status"),
        F.when(status == codes.LOADED, F.col("rows")).otherwise(0).alias("rows_loaded"),
        (is_readable & F.col("unit_warning")).alias("unit_warning"),
    )


def stage(workspace: Workspace, exports: TransformedExports) -> DataFrame:
    """Overwrite the staging table with the rows from the accepted files."""
    return workspace.warehouse.publish_table(
        Layer.LOADING, STAGING_TABLE, exports.rows()
    )


def load(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Transform, validate and merge uploaded files, and return their outcomes once all writes finish."""
    return load_uploaded(workspace, transform(lines))


def load_uploaded(workspace: Workspace, exports: TransformedExports) -> DataFrame:
    """Run :func:`load` on already transformed files."""
    return _finalize_load(
        workspace,
        exports,
        MERGE_RULE,
        lambda: merge_into_target(workspace, stage(workspace, exports), MERGE_RULE),
        lambda: _write_log(
            workspace,
            exports,
            MERGE_RULE,
            "fao_unreadable_log",
            find_unreadable_files(exports.lines),
        ),
    )


def backfill(workspace: Workspace, archive: DataFrame) -> DataFrame:
    """Load the archive like :func:`load`, but skip the staging table to avoid another copy of the data."""
    exports = transform_archive(archive)
    return _finalize_load(
        workspace,
        exports,
        ARCHIVE_RULE,
        lambda: merge_into_target(workspace, exports.rows(), ARCHIVE_RULE),
    )


def _finalize_load(
    workspace: Workspace,
    exports: TransformedExports,
    rule: MergeRule,
    *write_tasks: Callable[[], None]
) -> DataFrame:
    """Run ``write_tasks`` and the quarantine write concurrently, then log the outcomes once all have succeeded."""
    duplicate_key_files = exports.files(codes.REPEATED_KEY)
    run_concurrently(
        workspace.spark,
        *write_tasks,
        lambda: _write_log(
            workspace,
            exports,
            rule,
            "fao_quarantine",
            fao_lines.find_rejected_lines(exports.lines, duplicate_key_files),
        ),
        lambda: log_warnings(exports.outcomes),
    )
    _write_log(workspace, exports, rule, "fao_file_log", exports.outcomes)
    logger.info("fao load complete")
    return exports.outcomes


def _write_log(
    workspace: Workspace,
    exports: TransformedExports,
    rule: MergeRule,
    log_table: str,
    entries: DataFrame,
) -> None:
    """Write log entries tagged with ``channel``, since uploads and archived files have separate id sequences."""
    channel = F.lit(rule.channel).alias("channel")
    record(
        workspace.warehouse,
        log_table,
        entries.select(channel, "*"),
        exports.outcomes.select("file_id", channel),
    )


def log_warnings(outcomes: DataFrame) -> None:
    """Log how many files have unexpected units or were skipped. Neither condition fails the load."""
    is_skipped = F.col("status").isin(codes.UNREADABLE, codes.REPEATED_KEY)
    unit_warning_count, skipped_count = outcomes.agg(
        F.count_if("unit_warning"), F.count_if(is_skipped)
    ).first()
    if unit_warning_count:
        logger.warning(
            "%d file(s) hold values in units other than %s",
            unit_warning_count,
            codes.FAO_UNIT,
        )
    if skipped_count:
        logger.warning(
            "%d file(s) are skipped because they are unreadable or repeat a key",
            skipped_count,
        )
