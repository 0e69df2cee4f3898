"""Helpers for timezone-naive UTC timestamps, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, converting timezone-aware datetimes to UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def format_iso_timestamp(time: Column) -> Column:
    """Format a timestamp as ISO-8601 with six fractional digits, so it sorts chronologically."""
    # date_format would convert via the session time zone, where the local time may not exist.
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.get_json_object(F.to_json(F.struct(time.alias("time")), options), "$.time")


def parse_timestamp(text: Column, separators: str = "T ") -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss[.ffffff]`` timestamp, returning null for any other input."""
    pattern = (
        rf"\A(?!0000)\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d:\d\d(\.\d{{1,6}})?\z"
    )
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(20, 6)") * 1_000_000).cast("long")


def period_start(time: Column, duration: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned window of the given ``duration``."""
    microsecond = timedelta(microseconds=1)
    epoch_micros = micros_between(timestamp_literal(datetime(1970, 1, 1)), time)
    return time - F.lit(microsecond) * F.pmod(
        epoch_micros, F.lit(duration // microsecond)
    )


def month_start(time: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates, negative if ``end`` is earlier."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
