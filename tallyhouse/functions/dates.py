"""Date and timestamp expressions that are independent of the session time zone and locale."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

# M/d/yyyy H:mm. The catch-all alternative leaves the groups empty for other input, so the cast returns null.
_MONTH_FIRST_PATTERN = (
    r"(?s)\A(?:(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}:\d\d)|.*)\z"
)


def parse_timestamp_lenient(text: ColumnOrName) -> Column:
    """Parse `M/d/yyyy H:mm` with optional leading zeros. Return null for other formats or invalid timestamps."""
    return F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )


def is_invalid_timestamp(text: ColumnOrName) -> Column:
    """Check whether a string is non-null but not a valid `M/d/yyyy H:mm` timestamp."""
    return F.isnotnull(text) & parse_timestamp_lenient(text).isNull()


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`, the format used in exported files. Return null if parsing fails."""
    return as_column(text).try_cast("timestamp_ntz")


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal, keeping its wall-clock time and dropping its time zone."""
    return parse_iso_timestamp(F.lit(dt.replace(tzinfo=None).isoformat()))


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month, a cheaper grouping key than a string."""
    return F.trunc(date_of(timestamp), "month")


def month_key(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM`."""
    return F.substring(date_of(timestamp).cast("string"), 1, 7)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods from `start` to `end`: 23:00 to 01:00 the next day is 0."""
    return F.extract(F.lit("DAY"), as_column(end) - as_column(start)).cast("bigint")


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from `start` to `end`: 23:00 to 01:00 the next day is 1."""
    return F.datediff(date_of(end), date_of(start)).cast("bigint")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def weekday_number(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_of(timestamp)) - 1
