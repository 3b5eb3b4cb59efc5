"""Streaming tag states and zone sales from snapshot documents in arrival order.

Each micro-batch of documents is scoped and flattened, then summarised per tag by a
streaming aggregation: Spark's state store keeps every tag's merged summary (min and max
of its ordering key), checkpointed incrementally, and in update mode hands each batch
only the tags whose summary changed.  Those are merged into the tag-state table,
and the zone-day table is maintained by deltas: the changed tags' old contributions (one
tag, its sold flag) are subtracted from their old day and zone and the new ones added,
and a row whose tag count drops to zero disappears.  A late document can therefore move
a sale between rows, and nothing is dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.timeparse import utc_day
from tagflow.operators import lifecycle
from tagflow.sources import snapshots as sn
from tagflow.sources.workspace import held
from tagflow.streaming.backlog import arrived, batch_size
from tagflow.streaming.merged_table import MergedTable

_READ = "ts timestamp, sold int, zone string, product_group string"
TAG_SUMMARY_SCHEMA = f"serial string, first struct<{_READ}>, last struct<{_READ}>"
ZONE_DAY_SCHEMA = "day date, zone string, n_tags bigint, units bigint"


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("serial").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _sum_zones(zones: DataFrame) -> DataFrame:
    return zones.groupBy("day", "zone").agg(F.sum("n_tags").alias("n_tags"), F.sum("units").alias("units"))


class SnapshotState:
    """Tag summaries and zone-day counts after every committed batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tags = MergedTable(spark, f"{root}/tags", TAG_SUMMARY_SCHEMA, _merge_summaries)
        self.zone_days = MergedTable(spark, f"{root}/zones", ZONE_DAY_SCHEMA, _sum_zones)

    def summaries(self, version: int) -> DataFrame:
        return self.tags.read(version)

    def zones(self, version: int) -> DataFrame:
        """Days and zones that a tag holds."""
        return self.zone_days.read(version).where(F.col("n_tags") > 0)

    def latest(self) -> int:
        return self.tags.latest()

    def apply(self, changed: DataFrame, base: int, target: int) -> None:
        """Write version ``target``, the one after ``base``, with the summaries in ``changed``.

        ``changed`` holds the complete new summary of every tag the batch touched.
        Rerunning with the same arguments rewrites the same version.
        """

        def contribution(summaries: DataFrame, sign: int) -> DataFrame:
            s = lifecycle.states_from_summary(summaries)
            return s.select(
                utc_day("last_ts").alias("day"),
                "zone",
                F.lit(sign).cast("long").alias("n_tags"),
                (F.col("sold") * sign).cast("long").alias("units"),
            )

        with held(changed) as new:
            before = self.tags.read(base, keys=new.select("serial"))
            self.zone_days.write(target, contribution(before, -1).unionByName(contribution(new, 1)))
            self.tags.write(target, new)


def start_snapshot_stream(
    spark: SparkSession,
    source: str,
    root: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Start the stream over snapshot files under ``source``; state lives under ``root``.

    A batch takes ``files_per_trigger`` files, or more if many wait at the start.

    ``state_partitions`` (default: the cluster's cores) is the number of partitions of the
    per-tag state.  Spark fixes it at the stream's first start and records it in the
    checkpoint, so it is applied only while the query starts.
    """
    store = SnapshotState(spark, root)

    def process(changed: DataFrame, batch_id: int) -> None:
        store.apply(changed, base=batch_id, target=batch_id + 1)

    stream = (
        spark.readStream.schema(sn.SNAPSHOT_SCHEMA)
        .option("maxFilesPerTrigger", batch_size(arrived(spark, source, sn.SNAPSHOT_SCHEMA), files_per_trigger))
        .parquet(source)
    )
    summaries = lifecycle.state_summary(sn.snapshot_reads(stream))
    writer = (
        summaries.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def current_tag_states(spark: SparkSession, root: str) -> DataFrame:
    store = SnapshotState(spark, root)
    return lifecycle.states_from_summary(store.summaries(store.latest()))


def current_zone_sales(spark: SparkSession, root: str) -> DataFrame:
    store = SnapshotState(spark, root)
    return store.zones(store.latest()).select("day", "zone", "units")


def run_snapshot_stream(spark: SparkSession, source: str, root: str) -> SnapshotState:
    query = start_snapshot_stream(spark, source, root)
    query.awaitTermination()
    return SnapshotState(spark, root)
