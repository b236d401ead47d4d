"""Date truncation for ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")
