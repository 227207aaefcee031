"""Run days and date arithmetic, independent of the session time zone. Stored timestamps are timezone-naive."""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import date_format, hour, lit, make_dt_interval, trunc, when

from pollscope.functions import ColumnOrName, as_column

APP_ZONE = ZoneInfo("Asia/Seoul")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATETIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?\z"


def get_run_day(trigger_time: datetime) -> date:
    """Return the date of ``trigger_time`` in the app's time zone."""
    if trigger_time.tzinfo is None:
        raise ValueError("The trigger instant needs a time zone.")
    return trigger_time.astimezone(APP_ZONE).date()


def _start_of_next_day(day: date) -> Column:
    return lit((day + timedelta(days=1)).isoformat()).cast("timestamp_ntz")


def is_on_or_before_day(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a timestamp falls on or before ``day``. A plain comparison allows Parquet predicate pushdown."""
    return as_column(timestamp) < _start_of_next_day(day)


def is_after_day(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a timestamp falls on a date after ``day``."""
    return as_column(timestamp) >= _start_of_next_day(day)


def to_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(to_day(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month. Group by this and apply ``format_month`` after aggregating."""
    return trunc(to_day(timestamp), "month")


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def parse_timestamp(column: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``; null for any other input."""
    column = as_column(column)
    return when(column.rlike(_DATETIME_PATTERN), column.try_cast("timestamp_ntz"))
