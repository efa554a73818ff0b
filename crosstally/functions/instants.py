"""Extract UTC calendar fields from timestamps, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def _days_since_epoch(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return F.timestamp_seconds(_days_since_epoch(timestamp) * _SECONDS_PER_DAY)


def utc_year(timestamp: Column | str) -> Column:
    """Extract the UTC year from a timestamp."""
    return F.year(F.date_from_unix_date(_days_since_epoch(timestamp).cast("int"))).cast(
        "long"
    )
