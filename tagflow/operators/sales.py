"""Units (and revenue) sold per day and zone from per-tag snapshot states.

A tag's sale counts on the UTC date of its last sighting, in its first zone.  Groups
whose tags all stayed unsold are kept with zero units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.calendar import calendar_columns
from tagflow.functions.timeparse import utc_day


def zone_daily_sales(states: DataFrame) -> DataFrame:
    """``day, zone, units``: units is the number of sold tags in the group."""
    return states.groupBy(utc_day("last_ts").alias("day"), "zone").agg(
        F.sum("sold").cast("long").alias("units")
    )


def zone_group_daily_sales(states: DataFrame) -> DataFrame:
    """``day, zone, product_group, units``; sums over groups give ``zone_daily_sales``."""
    return states.groupBy(utc_day("last_ts").alias("day"), "zone", "product_group").agg(
        F.sum("sold").cast("long").alias("units")
    )


def zone_daily_revenue(states: DataFrame) -> DataFrame:
    """``day, zone, units, revenue``; revenue sums the last-read price of sold tags.

    Prices carry two decimals, so they are summed as decimals and exact.
    """
    priced = F.when(F.col("sold") == 1, F.col("price").cast("decimal(18,2)"))
    return states.groupBy(utc_day("last_ts").alias("day"), "zone").agg(
        F.sum("sold").cast("long").alias("units"),
        F.coalesce(F.sum(priced), F.lit(0).cast("decimal(28,2)")).cast("double").alias("revenue"),
    )


def sales_features(sales: DataFrame, measure: str = "units") -> DataFrame:
    """Calendar features of each zone-day row with ``measure`` as the double label."""
    return sales.select(
        *calendar_columns("day"), "zone", F.col(measure).cast("double").alias("label")
    )


def conversion_features(rates: DataFrame) -> DataFrame:
    """Calendar features of each conversion-rate row with the rate as label."""
    return rates.select(
        *calendar_columns("day"),
        "zone",
        "product_group",
        F.col("conversion_rate").alias("label"),
    )
