"""Where tags go between their sightings: time spent per zone, moves between zones, returns.

A tag's sightings are put in order within each hour, and the hours of a tag are then linked
by their first and last sightings.  No task has to order more than an hour of one tag, however
many sightings a calibration tag gathers.  Repeated sightings add no time and no moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.timeparse import wall_seconds
from tagflow.operators.lifecycle import LIFECYCLE_ORDER


def sighting_steps(reads: DataFrame) -> DataFrame:
    """``serial, at, to``: each sighting of a tag and the next one, null after the last.

    Both are structs of ``ts, sold, zone``, which is also the order of a tag's sightings.
    """
    keyed = reads.select(
        "serial", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"), F.struct("ts", "sold", "zone").alias("at")
    )
    in_hour = Window.partitionBy("serial", "day", "hour").orderBy("at")
    ordered = keyed.select("*", F.lead("at").over(in_hour).alias("to"), F.min("at").over(in_hour).alias("first"))
    hours = Window.partitionBy("serial").orderBy("day", "hour")
    within = ordered.where(F.col("to").isNotNull()).select("serial", "at", "to")
    between = ordered.where(F.col("to").isNull()).select("serial", "at", F.lead("first").over(hours).alias("to"))
    return within.unionByName(between)


def tag_dwell_by_zone(reads: DataFrame) -> DataFrame:
    """``serial, zone, dwell_seconds, sold``: the time from a sighting to the next belongs to its zone."""
    stay = F.coalesce(wall_seconds("to.ts") - wall_seconds("at.ts"), F.lit(0))
    per_zone = (
        sighting_steps(reads)
        .groupBy("serial", F.col("at.zone").alias("zone"))
        .agg(F.sum(stay).cast("long").alias("dwell_seconds"), F.max("at").alias("last"))
    )
    last = F.max("last").over(Window.partitionBy("serial"))
    return per_zone.select("serial", "zone", "dwell_seconds", last["sold"].cast("int").alias("sold"))


def zone_transition_counts(reads: DataFrame) -> DataFrame:
    """``day, from_zone, to_zone, n_moves, n_sold_moves``: moves on the day of the later sighting.

    Sold moves are those of tags whose last sighting is sold.
    """
    moved = F.col("to").isNotNull() & ~F.col("at.zone").eqNullSafe(F.col("to.zone"))
    per_tag = (
        sighting_steps(reads)
        .select(
            "serial",
            "at",
            F.when(moved, F.to_date("to.ts")).alias("day"),
            F.when(moved, F.col("at.zone")).alias("from_zone"),
            F.when(moved, F.col("to.zone")).alias("to_zone"),
        )
        .groupBy("serial", "day", "from_zone", "to_zone")
        .agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("last"))
    )
    # Sightings without a move have no day; they only help to find a tag's last one.
    last = F.max("last").over(Window.partitionBy("serial"))
    return (
        per_tag.withColumn("sold", last["sold"])
        .where(F.col("day").isNotNull())
        .groupBy("day", "from_zone", "to_zone")
        .agg(F.sum("n").alias("n_moves"), F.sum(F.col("n") * F.col("sold")).alias("n_sold_moves"))
    )


def returns_by_zone(reads: DataFrame) -> DataFrame:
    """``zone, product_group, n_returned``: tags with a ``Returned`` sighting, where their sale would count.

    ``reads`` carry their ``status``.  Each tag counts once, under its first zone and last group.
    """
    key = F.struct(*[F.col(c) for c in LIFECYCLE_ORDER])
    per_tag = reads.groupBy("serial").agg(
        F.min(key).alias("first"),
        F.max(key).alias("last"),
        F.bool_or(F.col("status").eqNullSafe(F.lit("Returned"))).alias("returned"),
    )
    return (
        per_tag.where("returned")
        .groupBy(F.col("first.zone").alias("zone"), F.col("last.product_group").alias("product_group"))
        .agg(F.count(F.lit(1)).alias("n_returned"))
    )
