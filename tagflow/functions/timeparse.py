"""Parsing of the time and date texts found in exports and forecast requests.

Everything here is a native Column expression, so it stays inside whole-stage code
generation and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export times are month-first with a two-digit year, with or without seconds:
# M/d/yy H:mm or M/d/yy H:mm:ss (month, day and hour with one or two digits).  ``\z`` is the very
# end, where ``$`` would accept a line break behind it.
EXPORT_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})(?::([0-5]\d))?\z"

# Forecast request dates are day-first: d/M/yy.
REQUEST_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})\z"

# Two-digit years from this value up are read as 19yy, those below as 20yy.
CENTURY_PIVOT = 69

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def full_year(yy: Column) -> Column:
    """Expand a two-digit year with the 69 pivot: 00-68 -> 20yy, 69-99 -> 19yy."""
    return F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)


def export_time(c: Column | str) -> Column:
    """Parse an export time text to ``timestamp_ntz``; null when it is not a real time.

    Accepts ``M/d/yy H:mm`` and ``M/d/yy H:mm:ss``.  Impossible dates (``02/30/23``),
    hours above 23, second 60, ISO text, empty strings and other junk give null.  The text is
    validated by one pattern match and cut into its numbers by one split.
    """
    c = _col(c)
    parts = F.split(c, r"[/ :]")

    def num(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    seconds = F.coalesce(num(5), F.lit(0))
    ts = F.try_make_timestamp_ntz(full_year(num(2)), num(0), num(1), num(3), num(4), seconds)
    return F.when(c.rlike(EXPORT_TIME_PATTERN), ts)


def date_of(year: Column, month: Column, day: Column) -> Column:
    """The date (year, month, day), or null when that day does not exist."""
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))


def request_date(c: Column | str) -> Column:
    """Parse a day-first ``d/M/yy`` request text to a date; null when it is not a real date."""
    c = _col(c)
    p = REQUEST_DATE_PATTERN
    d = date_of(full_year(_group(c, p, 3)), _group(c, p, 2), _group(c, p, 1))
    return F.when(c.rlike(p), d)


def wall_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970 to a time without a zone, the same in every session time zone."""
    ts = _col(ts)
    in_day = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.unix_date(F.to_date(ts)).cast("long") * 86400 + in_day


def utc_wall_time(ts: Column | str) -> Column:
    """An instant as its UTC wall-clock time without a zone, whatever the session time zone."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20, 0)") / 1_000_000).cast("decimal(18, 6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def sold_flag(status: Column | str) -> Column:
    """1 when the status is exactly ``Sold`` (case and spaces matter), else 0, null included."""
    return F.when(_col(status) == F.lit("Sold"), F.lit(1)).otherwise(F.lit(0))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
