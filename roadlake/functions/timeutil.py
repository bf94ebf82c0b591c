"""UTC time arithmetic on epoch microseconds.

Everything here is independent of ``spark.sql.session.timeZone``: hours and days are cut
from the epoch, so a job gives the same answer wherever its session runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts: Column | str, unit_micros: int) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of ``unit_micros``."""
    m = F.unix_micros(_col(ts))
    return m - F.pmod(m, F.lit(unit_micros))


def truncate(ts: Column | str, unit_micros: int) -> Column:
    """``ts`` truncated to a multiple of ``unit_micros`` since the epoch, as a timestamp."""
    return F.timestamp_micros(floor_micros(ts, unit_micros))


def utc_hour(ts: Column | str) -> Column:
    return truncate(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    days = (floor_micros(ts, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def bucket(ts: Column | str, unit_micros: int) -> Column:
    """Index of the ``unit_micros``-long epoch bucket holding ``ts`` (a long)."""
    return (floor_micros(ts, unit_micros) / unit_micros).cast("long")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, microseconds kept as the fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / MICROS_PER_SECOND


def utc_text(ts: Column | str, date_time_sep: str = " ") -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` text of the UTC wall clock of ``ts``."""
    tod = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d.%06d",
        (tod / MICROS_PER_HOUR).cast("int"),
        (F.pmod(tod, F.lit(MICROS_PER_HOUR)) / MICROS_PER_MINUTE).cast("int"),
        (F.pmod(tod, F.lit(MICROS_PER_MINUTE)) / MICROS_PER_SECOND).cast("int"),
        F.pmod(tod, F.lit(MICROS_PER_SECOND)).cast("int"),
    )
    text = F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(date_time_sep), clock)
    return F.when(_col(ts).isNotNull(), text)
