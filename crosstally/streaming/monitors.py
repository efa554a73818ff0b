"""Live table definitions for the yearly comparison, export reconciliation checks and daily upload activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.functions.instants import utc_midnight
from crosstally.functions.measures import sum_where, with_check_status
from crosstally.loads import fao_lines
from crosstally.models import staging
from crosstally.streaming.live_table import LiveTable

_EXPORT_CHECK_KEYS = ("file_id", "ipcc_category_code", "area_code", "year")
_FILE_DAY_KEYS = ("day_start", "file_id")
_LINE_KINDS = ("kept_lines", "unit_warnings", "missing_values")


def select_lines_to_check(lines: DataFrame, fao_items: DataFrame) -> DataFrame:
    """Select the agriculture and land use totals and components as input for :data:`EXPORT_CHECKS`."""
    level = F.col("ipcc_category_level")
    items = fao_items.filter(
        F.col("ipcc_category_code").isin(codes.AGRICULTURE, codes.LAND_USE)
        & level.isin(codes.TOTAL_LEVEL, codes.COMPONENT_LEVEL)
    )
    return (
        lines.filter(fao_lines.is_usable() & fao_lines.is_all_gases())
        .join(items, "item_code")
        .select(
            *_EXPORT_CHECK_KEYS, (level == codes.TOTAL_LEVEL).alias("is_total"), "value"
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each line's UTC upload day, file ID and metric flags as input for :data:`UPLOAD_ACTIVITY`."""
    return lines.select(
        utc_midnight("uploaded_at").alias("day_start"),
        "file_id",
        fao_lines.is_in_scope().alias("kept_lines"),
        fao_lines.has_unexpected_unit().alias("unit_warnings"),
        (fao_lines.is_in_scope() & F.isnull("value")).alias("missing_values"),
    )


def _compute_yearly_differences(cells: DataFrame) -> DataFrame:
    return staging.aggregate_pair_totals(cells).withColumn(
        "values_difference", F.col("cw_value") - F.col("fao_value")
    )


def _sum_per_check(lines: DataFrame) -> DataFrame:
    is_total = F.col("is_total")
    return lines.groupBy(*_EXPORT_CHECK_KEYS).agg(
        F.count_if(is_total).alias("totals"),
        sum_where(is_total).alias("total_value"),
        sum_where(~is_total).alias("parts_value"),
    )


def _summarize_checks_per_file(sums: DataFrame) -> DataFrame:
    checks = with_check_status(
        sums.filter(F.col("totals") > 0), "total_value", F.col("parts_value")
    )
    return checks.groupBy("file_id", "ipcc_category_code").agg(
        F.count("*").alias("checks"),
        F.count_if(F.col("status") == codes.NOT_OK).alias("not_ok"),
    )


def _count_per_file(lines: DataFrame) -> DataFrame:
    """Count lines per day and file. Distinct counts are not additive across batches, so files are rolled up last."""
    count_exprs = [F.count_if(name).alias(name) for name in _LINE_KINDS]
    return lines.groupBy(*_FILE_DAY_KEYS).agg(F.count("*").alias("lines"), *count_exprs)


def _count_per_day(files: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("lines", *_LINE_KINDS)]
    return files.groupBy("day_start").agg(F.count("*").alias("files"), *sum_exprs)


YEARLY_COMPARISON = LiveTable(
    "yearly_totals",
    tuple(staging.CELL_KEYS),
    staging.cell_sums,
    _compute_yearly_differences,
)
EXPORT_CHECKS = LiveTable(
    "export_checks", _EXPORT_CHECK_KEYS, _sum_per_check, _summarize_checks_per_file
)
UPLOAD_ACTIVITY = LiveTable(
    "upload_activity", _FILE_DAY_KEYS, _count_per_file, _count_per_day
)
