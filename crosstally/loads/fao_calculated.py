"""Calculate the five derived items that the publisher does not report.

Food retail belongs to two sectors, so it is split by gas into an energy item and an industry item. The
publisher also breaks down only the agrifood part of energy, industry and waste. A remainder item for each
sector makes its components sum to the sector total, which drill-down queries rely on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.functions.sql_text import in_sql
from crosstally.loads.fao_lines import is_direct_row, is_all_gases, is_retail, is_usable

_GROUP_KEYS = ["file_id", "area_code", "year"]

# Food retail is the only input broken down by gas.
_RETAIL_GASES_FILTER = in_sql("element_code", codes.COMBUSTION_GASES)
_RETAIL_F_GASES_FILTER = f"element_code = {codes.F_GASES}"


def build_calculated_entries(lines: DataFrame) -> DataFrame:
    """Return the calculated rows along with their inputs: ``total_value``, ``parts`` and ``parts_value``.

    All five items are computed in a single aggregation by file, area and year. An item is emitted only if at
    least one of the components it sums or subtracts is present in the source.
    """
    item_codes = [
        code
        for remainder in codes.REMAINDERS
        for code in (remainder.total, *remainder.parts)
    ]
    is_input = is_all_gases() & F.expr(in_sql("item_code", item_codes)) | is_retail(
        *codes.COMBUSTION_GASES, codes.F_GASES
    )
    entry_exprs = [
        _entry_sql(
            codes.RETAIL_ENERGY,
            f"count_if({_RETAIL_GASES_FILTER})",
            f"zeroifnull({_sum_where_sql(_RETAIL_GASES_FILTER)})",
        ),
        _entry_sql(
            codes.RETAIL_F_GASES,
            f"count_if({_RETAIL_F_GASES_FILTER})",
            _sum_where_sql(_RETAIL_F_GASES_FILTER),
        ),
        *map(_remainder_entry_sql, codes.REMAINDERS),
    ]
    return (
        lines.filter(is_usable() & is_input)
        .withColumn("item_code", _stored_item_code())
        .groupBy(_GROUP_KEYS)
        .agg(F.array(*map(F.expr, entry_exprs)).alias("entries"))
        .select(*_GROUP_KEYS, F.inline_outer("entries"))
        .filter("parts > 0")
    )


def build_table_rows(lines: DataFrame, calculated: DataFrame) -> DataFrame:
    """Return each file's candidate target rows: the union of its all-gas lines and its ``calculated`` entries."""
    # F-gas lines only need a new item code. Reading them from the source preserves their unit, flag and any duplicates.
    direct_rows = lines.filter(is_usable() & is_direct_row()).withColumns(
        {
            "item_code": _stored_item_code(),
            "note": F.when(is_all_gases(), F.col("note")).otherwise(
                codes.CALCULATED_NOTE
            ),
        }
    )
    aggregated_rows = calculated.filter(
        F.col("item_code") != codes.RETAIL_F_GASES
    ).withColumns({"unit": F.lit(codes.FAO_UNIT), "note": F.lit(codes.CALCULATED_NOTE)})
    columns = [
        "file_id",
        "area_code",
        "item_code",
        "year",
        "unit",
        "value",
        "flag",
        "note",
    ]
    return direct_rows.select(columns).unionByName(aggregated_rows.select(columns))


def _stored_item_code() -> Column:
    return F.when(is_retail(codes.F_GASES), codes.RETAIL_F_GASES).otherwise(
        F.col("item_code")
    )


def _sum_where_sql(condition: str) -> str:
    return f"sum(if({condition}, value, NULL))"


def _remainder_entry_sql(remainder: codes.Remainder) -> str:
    is_part = in_sql("item_code", remainder.parts)
    parts_count = f"count_if({is_part})"
    parts_sum = _sum_where_sql(is_part)
    total = _sum_where_sql(f"item_code = {remainder.total}")
    if len(remainder.parts) == 1:
        # A single component is subtracted as is: a null value gives a null remainder, and its flag is propagated.
        return _entry_sql(
            remainder.item,
            parts_count,
            parts_sum,
            total,
            flag=f"max(if({is_part}, flag, NULL))",
        )
    if codes.RETAIL_ENERGY in remainder.parts:
        parts_count = f"{parts_count} + int(any({_RETAIL_GASES_FILTER}))"
        parts_sum = _sum_where_sql(f"{is_part} OR {_RETAIL_GASES_FILTER}")
    return _entry_sql(remainder.item, parts_count, f"zeroifnull({parts_sum})", total)


def _entry_sql(
    item_code: int,
    parts_count: str,
    parts_sum: str,
    total: str | None = None,
    flag: str = "NULL",
) -> str:
    value = f"{total} - {parts_sum}" if total else parts_sum
    return f"""struct(
        {item_code}L AS item_code, {total or "NULL"} AS total_value, {parts_count} AS parts, {parts_sum} AS parts_value,
        {value} AS value, {flag} AS flag)"""
