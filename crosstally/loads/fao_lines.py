"""Filters and data quality checks that classify FAO export lines as valid, suspect or rejected."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally import codes, schemas
from crosstally.functions.sql_text import in_sql
from crosstally.operators.joins import join_null_safe
from crosstally.operators.required import has_missing_required
from crosstally.operators.year_masks import count_rows_and_flag_duplicates
from crosstally.storage.scratch import materialize

_LINE_COLUMNS = [
    "file_id",
    "line_no",
    "area_code",
    "item_code",
    "element_code",
    "year",
    "value",
]
_LINE_SERIES_KEYS = ["area_code", "item_code", "element_code"]


def is_in_scope() -> Column:
    """Match emission totals computed with the default method. Exports may also contain other domains and methods."""
    return F.expr(
        f"domain_code = '{codes.FAO_DOMAIN}' AND source_code = {codes.FAO_SOURCE}"
    )


def is_usable() -> Column:
    """Match in-scope lines that have an area, an item and a year."""
    return is_in_scope() & ~has_missing_required(schemas.FAO_DATA)


def is_all_gases() -> Column:
    """Match lines that report all gases combined, as CO2 equivalent."""
    return F.expr(f"element_code = {codes.ALL_GASES}")


def is_retail(*element_codes: int) -> Column:
    """Match food retail lines for any of the given gases."""
    return F.expr(
        f"item_code = {codes.FOOD_RETAIL} AND {in_sql('element_code', element_codes)}"
    )


def is_direct_row() -> Column:
    """Check whether a usable line maps directly to a target row, rather than being aggregated or dropped."""
    return is_all_gases() | is_retail(codes.F_GASES)


def has_unexpected_unit() -> Column:
    """Match in-scope lines whose unit is null or not kilotons."""
    return is_in_scope() & F.expr(f"unit IS DISTINCT FROM '{codes.FAO_UNIT}'")


def materialize_relevant_lines(lines: DataFrame) -> DataFrame:
    """Materialize the lines that are loaded directly, aggregated or quarantined, dropping description columns."""
    is_relevant = (
        is_direct_row()
        | is_retail(*codes.COMBUSTION_GASES)
        | has_missing_required(schemas.FAO_DATA)
    )
    relevant = materialize(
        lines.filter(is_in_scope() & is_relevant).select(
            *_LINE_COLUMNS, "unit", "flag", "note"
        )
    )
    return relevant.withColumns(
        {"domain_code": F.lit(codes.FAO_DOMAIN), "source_code": F.lit(codes.FAO_SOURCE)}
    )


def label_by_item_element(
    lines: DataFrame, pairs: Iterable[tuple[int, int]]
) -> DataFrame:
    """Return in-scope lines with ``side`` 'extracted' if their (item, element) is in ``pairs``, else 'remaining'."""
    items_by_element: dict[int, set[int]] = {}
    for item, element in pairs:
        items_by_element.setdefault(element, set()).add(item)
    matches_pair = F.lit(False)
    for element, items in items_by_element.items():
        matches_pair |= (F.col("element_code") == element) & F.col("item_code").isin(
            *items
        )
    side = F.when(matches_pair, "extracted").otherwise("remaining")
    return lines.filter(is_in_scope()).select(*_LINE_COLUMNS, side.alias("side"))


def summarize_unit_warnings(lines: DataFrame) -> DataFrame:
    """Return the line count and first line number for each file and unit other than kilotons."""
    return (
        lines.filter(has_unexpected_unit())
        .groupBy("file_id", "unit")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
    )


def find_files_with_duplicate_keys(lines: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each file in which multiple lines map to the same target row."""
    direct_rows = lines.filter(is_usable() & is_direct_row())
    return (
        count_rows_and_flag_duplicates(direct_rows, "file_id", _LINE_SERIES_KEYS)
        .filter("repeats")
        .select("file_id")
    )


def find_rejected_lines(lines: DataFrame, suspect_files: DataFrame) -> DataFrame:
    """Return in-scope lines with a missing or duplicate key, along with the rejection ``reason``.

    Only ``suspect_files`` are checked for duplicates. A single scan narrows the lines to a small candidate set.
    """
    has_missing_key = has_missing_required(schemas.FAO_DATA)
    suspects = suspect_files.select("file_id", F.lit(True).alias("is_suspect"))
    flagged = lines.filter(is_in_scope() & (has_missing_key | is_direct_row())).join(
        suspects, "file_id", "left"
    )
    candidates = materialize(
        flagged.filter(has_missing_key | F.col("is_suspect")).select(_LINE_COLUMNS)
    )

    keys = ["file_id", *_LINE_SERIES_KEYS, "year"]
    reason = F.when(has_missing_key, "missing_key").when(
        F.col("count") > 1, codes.REPEATED_KEY
    )
    # Force a sort-merge join: both sides grow with the uploads and need far more memory than their file sizes suggest.
    with_counts = join_null_safe(
        candidates, candidates.groupBy(keys).count().hint("merge"), keys
    )
    return with_counts.select(*_LINE_COLUMNS, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )
