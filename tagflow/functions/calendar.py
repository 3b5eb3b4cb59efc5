"""Calendar features of a date, as the forecasting models use them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_FIELDS = ["year", "month", "week_of_month", "day_of_month", "day_of_week"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_of_month(day: Column | str) -> Column:
    """Days 1-7 are week 1, 8-14 week 2, ..., 29-31 week 5 (not calendar weeks)."""
    return (F.floor((F.dayofmonth(_col(day)) - 1) / 7) + 1).cast("int")


def day_of_week(day: Column | str) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(_col(day)).cast("int")


def calendar_columns(day: Column | str) -> list[Column]:
    """The five calendar feature columns of a date, named as in ``CALENDAR_FIELDS``."""
    d = _col(day)
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        week_of_month(d).alias("week_of_month"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        day_of_week(d).alias("day_of_week"),
    ]
