"""Time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Epoch seconds of the years 1 to 9999, which timestamps can hold.
FIRST_SECOND, END_SECOND = -62_135_596_800, 253_402_300_800


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (a double with fraction) as a timestamp, rounded to the microsecond.

    A number outside the years 1 to 9999, such as a time in microseconds, gives null.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    known = F.when((s >= FIRST_SECOND) & (s < END_SECOND), s)
    return F.timestamp_micros(F.round(known * F.lit(1_000_000)).try_cast("bigint"))


def instant(wall: Column | str, zone: str) -> Column:
    """The moment at which clocks in ``zone`` showed the zone-less timestamp ``wall``.

    Null for times that a clock change skips, and for those it repeats.
    """
    w = F.col(wall) if isinstance(wall, str) else wall
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), w)

    def shown(time: Column) -> Column:
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), time)

    hour = F.expr("INTERVAL 1 HOUR")
    once = (shown(utc) == w) & (shown(utc + hour) != w) & (shown(utc - hour) != w)
    return F.when(once, F.concat(utc.cast("string"), F.lit("Z")).cast("timestamp"))


def utc_floor(time: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long span holding ``time``, aligned to UTC in any session time zone."""
    t = F.col(time) if isinstance(time, str) else time
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(step)).cast("bigint") * F.lit(step))


def utc_date(time: Column | str) -> Column:
    """UTC date of ``time`` in any session time zone."""
    t = F.col(time) if isinstance(time, str) else time
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
