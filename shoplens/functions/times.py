"""Arithmetic on zone-less timestamps that never depends on the session time zone.

Spark converts some timestamp_ntz arithmetic through the session time zone, which
shifts results by an hour around daylight-saving changes.  These helpers build
the count of microseconds since 1970-01-01 00:00:00 from the calendar date and the
time-of-day fields instead, which are read from the value as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), t)
    micros_of_day = ((F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60) * MICROS_PER_SECOND
                     + (seconds * MICROS_PER_SECOND).cast("long"))
    return days * MICROS_PER_DAY + micros_of_day


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / MICROS_PER_SECOND).cast("long")


def later_than(ts: Column | str, since: Column | str, micros: int) -> Column:
    """True when ``ts`` is more than ``micros`` microseconds after ``since``."""
    return (epoch_micros(ts) - epoch_micros(since)) > F.lit(micros)


def as_instant(ts: Column | str) -> Column:
    """The zone-less time read as UTC, as a zoned timestamp (for watermarks)."""
    return F.timestamp_micros(epoch_micros(ts))


def hour_start(ts: Column | str) -> Column:
    """The zone-less timestamp truncated to its hour, still zone-less.  Built from
    the value's own fields: ``date_trunc`` would return a zoned timestamp."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def parse_duration_micros(text: str) -> int:
    """Microseconds of a duration such as '1 HOUR', '2 hours' or '30 minutes'."""
    amount, unit = text.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.lower().rstrip("s")]
    return int(float(amount) * scale * MICROS_PER_SECOND)
