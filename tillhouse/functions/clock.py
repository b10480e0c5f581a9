"""Date and timestamp expressions. All writes in a run share a single run timestamp."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(now: datetime) -> Column:
    """Return a datetime as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(now.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def day(value: date) -> Column:
    """Return the date part of a date or datetime as a DATE literal."""
    return F.lit(date(value.year, value.month, value.day).isoformat()).cast("date")


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, ignoring time zones.

    Spark's built-in timestamp subtraction uses the session time zone, so it gains or loses an
    hour across daylight saving transitions.
    """
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    minutes = (F.unix_date(ts.cast("date")).cast("bigint") * 24 + F.hour(ts)) * 60
    seconds = F.extract(F.lit("SECOND"), ts)
    return (minutes + F.minute(ts)) * 60_000_000 + (seconds * 1_000_000).cast("bigint")
