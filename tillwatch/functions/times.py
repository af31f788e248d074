"""Date and time arithmetic for ``timestamp_ntz`` values.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert a ``timestamp_ntz`` using the session time
zone, which shifts times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)


def timestamp_literal(ts: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(ts.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Create a day-time interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def midnight_before(ts: datetime, days: int) -> datetime:
    """Return the start of the day ``days`` calendar days before ``ts``."""
    return datetime.combine(ts.date() - timedelta(days=days), time.min)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return F.call_function("div", end - start, interval(MICROSECOND))


def intervals_since_epoch(ts: Column, step: timedelta) -> Column:
    """Return the number of ``step`` intervals from the Unix epoch to ``ts``, rounded down."""
    epoch_micros = micros_between(timestamp_literal(EPOCH), ts)
    step_micros = F.lit(step // MICROSECOND)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, step_micros), step_micros
    )


def ceil_timestamp(ts: Column, step: timedelta) -> Column:
    """Round ``ts`` up to the nearest multiple of ``step`` since the epoch."""
    return timestamp_literal(EPOCH) + interval(step) * (
        intervals_since_epoch(ts - interval(MICROSECOND), step) + 1
    )


def hour_start(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + interval(HOUR) * F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(ts) - 1
