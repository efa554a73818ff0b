"""Load CW JSON responses into the target table, keyed by series and year."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally import codes, schemas
from crosstally.functions.instants import utc_year
from crosstally.loads.target import merge_into_target, merge_with_retractions, record
from crosstally.operators.joins import join_null_safe
from crosstally.operators.merge import UPDATED_AT, MergeRule
from crosstally.operators.required import (
    conform_to_schema,
    has_missing_required,
    missing_columns,
)
from crosstally.session import run_concurrently
from crosstally.sources.json_pages import (
    TEXT_FIELDS,
    parse_pages,
    explode_series_records,
    find_unreadable_pages,
    explode_yearly_points,
)
from crosstally.storage.scratch import materialize
from crosstally.storage.warehouse import Layer
from crosstally.workspace import Workspace

logger = logging.getLogger(__name__)

MERGE_RULE = MergeRule(
    "cw_data",
    schemas.CW_DATA,
    ("id", "year"),
    "request_id",
    "request",
    ("iso_code3", "sector"),
)
STAGING_TABLE = "cw_data_stg"
REQUEST_LOG = "cw_request_log"


def override_filters(
    requests: DataFrame,
    start_year: int | None,
    end_year: int | None,
    regions: Sequence[str] | None,
) -> DataFrame:
    """Override the year and region filters of every request. A ``None`` argument leaves that filter unchanged."""
    overrides = {
        "start_year": start_year,
        "end_year": end_year,
        "regions": None if regions is None else list(regions),
    }
    types = {field.name: field.dataType for field in schemas.CW_REQUESTS}
    return requests.withColumns(
        {
            name: F.lit(value).cast(types[name])
            for name, value in overrides.items()
            if value is not None
        }
    )


def extract_page_records(parsed_pages: DataFrame) -> DataFrame:
    """Return every record from the readable pages, with its count of yearly data points as ``points``."""
    point_count = F.coalesce(F.array_size("emissions"), F.lit(0)).cast("long")
    return explode_series_records(parsed_pages).select(
        "page_id",
        "request_id",
        "record_no",
        "id",
        *TEXT_FIELDS,
        point_count.alias("points")
    )


def get_rejected_rows(parsed_pages: DataFrame) -> DataFrame:
    """Return target-series data points that lack required values, listing those columns in ``missing_columns``."""
    return (
        explode_yearly_points(
            explode_series_records(parsed_pages).filter(_is_target_series())
        )
        .filter(has_missing_required(schemas.CW_DATA))
        .select(
            "request_id",
            "page_id",
            "record_no",
            "point_no",
            "id",
            "iso_code3",
            "sector",
            "year",
            "value",
        )
        .withColumn("missing_columns", missing_columns(schemas.CW_DATA))
    )


def staged_rows(requests: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Return the valid data points that match each request's filters, excluding requests with an unreadable page.

    The publisher also returns gases, years and countries that were not requested, so every filter is applied here.
    """
    unreadable_request_ids = (
        find_unreadable_pages(parsed_pages).select("request_id").distinct()
    )
    readable_requests = _with_default_years(requests).join(
        unreadable_request_ids, "request_id", "left_anti"
    )
    no_region_filter = F.isnull("regions") | (F.array_size("regions") == 0)
    # Join before exploding the pages to shuffle one row per page instead of one per data point.
    records = explode_series_records(
        join_null_safe(parsed_pages, readable_requests, ["request_id"])
    ).filter(
        _is_target_series()
        & (no_region_filter | F.array_contains("regions", F.col("iso_code3")))
    )
    points = explode_yearly_points(records).filter(
        ~has_missing_required(schemas.CW_DATA)
        & F.col("year").between(F.col("start_year"), F.col("end_year"))
    )
    return conform_to_schema(
        points.withColumnRenamed("received_at", UPDATED_AT),
        schemas.CW_DATA,
        "request_id",
    )


def build_request_outcomes(
    requests: DataFrame, parsed_pages: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return one row per request with its resolved year range, response counts and load status."""
    page_counts = parsed_pages.groupBy("request_id").agg(
        F.count("*").alias("pages"),
        F.count_if(F.isnull("records")).alias("unreadable_pages"),
    )
    row_counts = (
        staged.groupBy("request_id", *MERGE_RULE.keys)
        .count()
        .groupBy("request_id")
        .agg(
            F.sum("count").alias("staged_rows"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
        )
    )
    count_columns = ["pages", "unreadable_pages", "staged_rows", "repeated_keys"]
    status = (
        F.when(F.col("unreadable_pages") > 0, codes.UNREADABLE)
        .when(F.col("repeated_keys") > 0, codes.REPEATED_KEY)
        .when(F.col("staged_rows") == 0, codes.EMPTY)
        .otherwise(codes.LOADED)
    )
    return (
        _with_default_years(requests)
        .join(page_counts, "request_id", "left")
        .join(row_counts, "request_id", "left")
        .fillna(0, count_columns)
        .select(
            "request_id",
            "start_year",
            "end_year",
            *count_columns,
            status.alias("status")
        )
    )


def find_missing_regions(
    requests: DataFrame, staged: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each requested ``region`` that has no staged rows for its request.

    ``known`` is true for a valid country code. ``closest_code`` is the country code that matches when case and
    surrounding spaces are ignored.
    """
    requested_regions = requests.select(
        "request_id",
        F.explode(F.array_distinct(F.array_compact("regions"))).alias("region"),
    )
    staged_regions = staged.select(
        "request_id", F.col("iso_code3").alias("region")
    ).distinct()
    code = F.col("iso_alpha3_code")
    code_lookup = countries.groupBy(F.upper(F.trim(code)).alias("plain")).agg(
        F.collect_set(code).alias("codes")
    )
    return (
        requested_regions.join(staged_regions, ["request_id", "region"], "left_anti")
        .join(code_lookup, F.upper(F.trim("region")).eqNullSafe(F.col("plain")), "left")
        .select(
            "request_id",
            "region",
            F.coalesce(F.array_contains("codes", F.col("region")), F.lit(False)).alias(
                "known"
            ),
            F.array_min("codes").alias("closest_code"),
        )
    )


def get_accepted_rows(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the rows that :func:`load` would merge, for previews that must not modify any table."""
    parsed_pages = materialize(parse_pages(pages))
    staged = materialize(staged_rows(requests, parsed_pages))
    return _drop_rejected_requests(
        staged, materialize(build_request_outcomes(requests, parsed_pages, staged))
    )


def load(
    workspace: Workspace, requests: DataFrame, pages: DataFrame, revocably: bool = False
) -> DataFrame:
    """Stage, validate and merge the responses to ``requests``, and return their outcomes once all writes finish.

    Each request is loaded or rejected as a whole, independently of the others. Set ``revocably`` for responses that
    may still receive more pages, so that a later rejection retracts the rows already merged.
    """
    return load_parsed(workspace, requests, materialize(parse_pages(pages)), revocably)


def load_parsed(
    workspace: Workspace,
    requests: DataFrame,
    parsed_pages: DataFrame,
    revocably: bool,
    held: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`load` on already parsed pages. Requests in ``held`` are logged as held and are not merged."""
    warehouse = workspace.warehouse
    staged = warehouse.publish_table(
        Layer.LOADING, STAGING_TABLE, staged_rows(requests, parsed_pages)
    )
    outcomes = build_request_outcomes(requests, parsed_pages, staged)
    if held is not None:
        with_hold_status = outcomes.join(
            held.select("request_id", F.lit(codes.HELD).alias("hold")),
            "request_id",
            "left",
        )
        outcomes = with_hold_status.withColumn(
            "status", F.coalesce("hold", "status")
        ).drop("hold")
    outcomes = materialize(outcomes)
    request_ids = outcomes.select("request_id")
    accepted_rows = _drop_rejected_requests(staged, outcomes)

    def merge_accepted_rows() -> None:
        if revocably:
            merge_with_retractions(workspace, accepted_rows, request_ids, MERGE_RULE)
        else:
            merge_into_target(workspace, accepted_rows, MERGE_RULE)

    def write_log(log_table: str, entries: DataFrame) -> None:
        record(
            warehouse,
            log_table,
            entries.join(request_ids, "request_id", "left_semi"),
            request_ids,
        )

    run_concurrently(
        workspace.spark,
        merge_accepted_rows,
        lambda: write_log("cw_quarantine", get_rejected_rows(parsed_pages)),
        lambda: write_log("cw_unreadable_log", find_unreadable_pages(parsed_pages)),
    )
    record(warehouse, REQUEST_LOG, outcomes, request_ids)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "cw load complete; requests by outcome: %s",
            dict(outcomes.groupBy("status").count().collect()),
        )
    return outcomes


def _with_default_years(requests: DataFrame) -> DataFrame:
    """Default a null start or end year to the UTC year in which the request was received."""
    request_year = utc_year("received_at")
    return requests.withColumns(
        {name: F.coalesce(name, request_year) for name in ("start_year", "end_year")}
    )


def _is_target_series() -> Column:
    return (F.col("data_source") == codes.CW_DATA_SOURCE) & (
        F.col("gas") == codes.CW_GAS
    )


def _drop_rejected_requests(staged: DataFrame, outcomes: DataFrame) -> DataFrame:
    rejected_request_ids = outcomes.filter(
        F.col("status").isin(codes.REPEATED_KEY, codes.HELD)
    ).select("request_id")
    return staged.join(rejected_request_ids, "request_id", "left_anti")
