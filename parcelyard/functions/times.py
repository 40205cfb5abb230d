"""Column expressions for timezone-naive timestamps.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These functions use ``timestamp_ntz`` throughout.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column

MINUTE, HOUR = 60, 3600

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(ts.isoformat(" ")).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    return timestamp_ntz_literal(datetime.combine(day, time.min))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss``; null for any other format or an invalid date."""
    text = column(text)
    return F.when(
        text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), text.try_cast("timestamp_ntz")
    )


def parse_staged_time(text: ColumnOrName) -> Column:
    """Parse a database dump timestamp, ignoring fractional seconds and any time zone offset."""
    return parse_timestamp(F.substring(text, 1, 19))


def parse_report_time(text: ColumnOrName) -> Column:
    """Parse a desk report timestamp such as ``7-Nov-2021 8:15``; null if invalid."""
    matched = F.regexp_substr(text, F.lit(r"^\d\d?-[A-Za-z]{3}-\d{4} \d\d?:\d\d\z"))
    utc_ts = F.try_to_timestamp(
        F.concat(matched, F.lit("Z")), F.lit("d-MMM-yyyy H:mmX")
    )
    return timestamp_ntz_literal(_EPOCH) + F.make_dt_interval(
        secs=F.unix_seconds(utc_ts)
    )


def format_short_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``dd/MM/yy HH.mm``."""
    return F.regexp_replace(
        ts.cast("string"), r"^.*(\d\d)-(\d\d)-(\d\d) (\d\d):(\d\d).*", "$3/$2/$1 $4.$5"
    )


def format_minute(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return F.substring_index(ts.cast("string"), ":", 2)


def format_month(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring_index(calendar_day(ts).cast("string"), "-", 2)


def calendar_day(ts: ColumnOrName) -> Column:
    return column(ts).cast("date")


def truncate_time(ts: ColumnOrName, unit: str) -> Column:
    """Truncate a timestamp to the ``hour``, ``minute`` or ``second``."""
    extractors = {
        "hour": [F.hour],
        "minute": [F.hour, F.minute],
        "second": [F.hour, F.minute, F.second],
    }[unit]
    return calendar_day(ts).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), *(func(ts) for func in extractors)
    )


def in_date_range(ts: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive date range, using a predicate that pushes down to Parquet."""
    ts = column(ts)
    return (ts >= start_of_day(start_date)) & (
        ts < start_of_day(end_date + timedelta(days=1))
    )


def in_lookback(ts: ColumnOrName, as_of_date: date, days: int) -> Column:
    """Check whether a timestamp falls on ``as_of_date`` or within the preceding ``days`` days."""
    return in_date_range(ts, as_of_date - timedelta(days=days), as_of_date)


def add_days(ts: ColumnOrName, days: ColumnOrName) -> Column:
    """Add ``days`` to a timestamp, preserving the time of day; null on overflow."""
    return F.try_add(ts, F.try_multiply(F.make_dt_interval(days=F.lit(1)), days))


def add_hours(ts: ColumnOrName, hours: ColumnOrName) -> Column:
    return column(ts) + F.make_dt_interval(hours=hours)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of day boundaries crossed: 23:59 to 00:01 is one day."""
    return F.datediff(calendar_day(end), calendar_day(start))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of hour boundaries crossed: 01:30 to 02:00 is one hour."""
    return days_between(start, end).cast("long") * 24 + F.hour(end) - F.hour(start)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from ``start`` to ``end`` in whole seconds."""
    return (column(end) - column(start)).cast("long")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional hours."""
    return (column(end) - column(start)).cast("decimal(19,6)").cast("double") / HOUR


def time_slot(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp. Indexes never decrease over time."""
    return F.floor(elapsed_seconds(timestamp_ntz_literal(_EPOCH), ts) / bucket_seconds)
