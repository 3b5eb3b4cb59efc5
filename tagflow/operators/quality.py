"""Data-quality reports over raw snapshots: late arrivals and re-sent documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.timeparse import utc_hour
from tagflow.sources.workspace import materialize

LATE_AFTER_MICROS = 24 * 3_600_000_000


def is_late(ingested: str = "ingested_at", seen: str = "time", limit_micros: int = LATE_AFTER_MICROS):
    """True when a document reached the store more than ``limit`` after its sighting."""
    return (F.unix_micros(F.col(ingested)) - F.unix_micros(F.col(seen))) > F.lit(limit_micros)


def on_time_hourly(snapshots: DataFrame) -> DataFrame:
    """On-time documents per UTC hour and zone: document count and distinct tags."""
    docs = snapshots.where(~is_late()).select(
        utc_hour("time").alias("hour"),
        F.col("value.zone.value.name").alias("zone"),
        F.col("value.serialNumber").alias("serial"),
    )
    # Distinct tags per group as two plain aggregations: first (group, tag), then group.
    per_tag = docs.groupBy("hour", "zone", "serial").agg(F.count(F.lit(1)).alias("n"))
    return per_tag.groupBy("hour", "zone").agg(
        F.sum("n").cast("long").alias("n_docs"), F.count("serial").alias("n_tags")
    )


def suspected_repeats(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows whose ``columns`` hash like those of another row; every repeated row is among them.

    Only the hashes are shuffled.  Those found twice are written first, so that Spark knows
    their size: it broadcasts them while they are few, and unique rows then stay where they
    are.  Equal hashes prove nothing: callers compare the rows that are left.
    """
    digest = F.xxhash64(*columns)
    twice = rows.groupBy(digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    suspects = materialize(twice.select("_digest"))
    return rows.join(suspects, digest == F.col("_digest"), "left_semi")


def resent_documents(snapshots: DataFrame) -> DataFrame:
    """Groups of documents with equal ``time`` and ``value`` (nulls equal), at least two per group."""
    return (
        suspected_repeats(snapshots, "time", "value")
        .groupBy("time", "value")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("snapshot_id").alias("first_id"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .where(F.col("n_copies") >= 2)
        .select(
            F.col("value.serialNumber").alias("serial"),
            "time",
            "n_copies",
            "first_id",
            "first_ingested",
            "last_ingested",
        )
    )
