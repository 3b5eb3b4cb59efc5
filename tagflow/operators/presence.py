"""Daily stock presence, sales and conversion rate per zone and product group.

Presence is computed by a sweep instead of expanding every tag into its days: each
lifecycle emits +1 on its first day, -1 on the day after its last, and its sold flag on
its last day.  After one aggregation per (zone, group, day) a running sum over days
gives the number of tags present on every event day, and the count holds until the
next event.  The work is three rows per tag plus the output, however long tags live,
and the conversion rate needs no join: a sold tag is always present in its own zone and
group on its sale day, so both counts come out of the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["day", "zone", "product_group"]


EVENT_SCHEMA = "zone string, product_group string, day date, delta long, sold long"


def tag_events(lifecycles: DataFrame) -> DataFrame:
    """Changes in stock (``delta``) and sales of every tag, in ``EVENT_SCHEMA``; they may be summed."""
    first_day = F.to_date("first_ts")
    last_day = F.to_date("last_ts")
    none = F.lit(0).cast("long")
    return lifecycles.select(
        "zone",
        "product_group",
        F.explode(
            F.array(
                F.struct(first_day.alias("day"), F.lit(1).cast("long").alias("delta"), none.alias("sold")),
                F.struct(F.date_add(last_day, 1).alias("day"), F.lit(-1).cast("long").alias("delta"), none.alias("sold")),
                F.struct(last_day.alias("day"), none.alias("delta"), F.col("sold").cast("long").alias("sold")),
            )
        ).alias("e"),
    ).select("zone", "product_group", "e.day", "e.delta", "e.sold")


def sum_events(events: DataFrame) -> DataFrame:
    """One row per zone, group and day."""
    return events.groupBy("zone", "product_group", "day").agg(F.sum("delta").alias("delta"), F.sum("sold").alias("sold"))


def _running(daily: DataFrame) -> DataFrame:
    """Tags present from each event day on, until ``next_day``, and those sold on it."""
    by_day = Window.partitionBy("zone", "product_group").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        "zone",
        "product_group",
        F.sum("delta").over(running).alias("n_present"),
        F.col("sold").alias("n_sold"),
        F.lead("day").over(by_day).alias("next_day"),
    )


def _daily_events(lifecycles: DataFrame) -> DataFrame:
    return _running(sum_events(tag_events(lifecycles)))


def _expanded(lifecycles: DataFrame) -> DataFrame:
    """Every (day, zone, group) with stock: n_present, and n_sold on that day."""
    events = _daily_events(lifecycles).where(F.col("n_present") > 0)
    days = F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))
    return events.select(
        "zone",
        "product_group",
        "n_present",
        "n_sold",
        F.posexplode(days).alias("offset", "d"),
    ).select(
        F.col("d").alias("day"),
        "zone",
        "product_group",
        F.col("n_present").cast("long").alias("n_present"),
        F.when(F.col("offset") == 0, F.col("n_sold")).otherwise(F.lit(0)).cast("long").alias("n_sold"),
    )


def daily_presence(lifecycles: DataFrame) -> DataFrame:
    """Tags present per day, zone and group; each tag counts on every day of its lifecycle."""
    return _expanded(lifecycles).select(*KEYS, "n_present")


def daily_sold(lifecycles: DataFrame) -> DataFrame:
    """Sold tags per day of last sighting, first zone and last group."""
    return (
        lifecycles.where(F.col("sold") == 1)
        .groupBy(F.to_date("last_ts").alias("day"), "zone", "product_group")
        .agg(F.count(F.lit(1)).alias("n_sold"))
    )


def _with_rate(rows: DataFrame) -> DataFrame:
    rate = F.col("n_sold").cast("double") / F.col("n_present").cast("double")
    return rows.select(*KEYS, "n_sold", "n_present", rate.alias("conversion_rate"))


def rate_of_events(daily: DataFrame) -> DataFrame:
    """Conversion rate of every day with a sale, from summed events."""
    return _with_rate(_running(daily).where(F.col("n_sold") > 0))


def conversion_rate(lifecycles: DataFrame, include_zero: bool = False) -> DataFrame:
    """Tags sold that day over tags present, per day, zone and group.

    By default only days with at least one sale appear (rates in (0, 1]);
    ``include_zero`` gives every day with stock (rates in [0, 1]).
    """
    return _with_rate(_expanded(lifecycles)) if include_zero else rate_of_events(sum_events(tag_events(lifecycles)))
