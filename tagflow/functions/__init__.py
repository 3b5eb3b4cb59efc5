"""Column expressions built only from native Spark SQL functions."""

from tagflow.functions.calendar import calendar_columns, day_of_week, week_of_month
from tagflow.functions.errors import (
    abs_error,
    pct_error,
    squared_error,
    squared_log_error,
)
from tagflow.functions.timeparse import (
    export_time,
    request_date,
    sold_flag,
    utc_day,
    utc_hour,
)

__all__ = [
    "abs_error",
    "calendar_columns",
    "day_of_week",
    "export_time",
    "pct_error",
    "request_date",
    "sold_flag",
    "squared_error",
    "squared_log_error",
    "utc_day",
    "utc_hour",
    "week_of_month",
]
