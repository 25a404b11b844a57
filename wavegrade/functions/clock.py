"""Arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ), independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavegrade.functions.numeric import as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def now() -> datetime:
    """Return the current wall-clock time, truncated to seconds."""
    return datetime.now().replace(microsecond=0)


def duration_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def next_boundary(timestamp: datetime, interval: timedelta) -> datetime:
    """Return the first epoch-aligned ``interval`` boundary at or after ``timestamp``."""
    return timestamp + (EPOCH - timestamp) % interval


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal; a plain literal would be interpreted in the local time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the start of the window containing ``timestamp``. Windows are epoch-aligned and end-exclusive.

    This uses Spark's tumbling window, so a single ``select`` can use only one ``interval``.
    """
    return F.window(timestamp, f"{duration_micros(interval)} microseconds").getField(
        "start"
    )


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast ``timestamp`` to a date."""
    return as_column(timestamp).cast("date")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(MICROSECOND))


def to_micros(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def from_micros(epoch_micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_ntz_literal(EPOCH) + as_column(epoch_micros) * F.lit(MICROSECOND)
