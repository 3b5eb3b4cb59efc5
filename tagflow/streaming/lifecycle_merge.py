"""Keep a per-tag lifecycle table current by merging export files batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators import lifecycle, presence
from tagflow.sources import exports as ex
from tagflow.sources.workspace import held
from tagflow.streaming.backlog import batch_size
from tagflow.streaming.merged_table import MergedTable

# Mergeable lifecycle summary: ordering-key structs for the first and last read.
_READ = "ts timestamp_ntz, sold int, zone string, product_group string, brand string, department string"
LIFECYCLE_STATE_SCHEMA = f"serial string, first struct<{_READ}>, last struct<{_READ}>, n_reads bigint"


class LifecycleTable:
    """Lifecycle summaries keyed by serial, the export files merged into them, and daily events.

    The events are the changes in stock and the sales per day, zone and group, from which the
    conversion rate follows.  A batch moves them by its own tags alone: their earlier
    contributions are taken back and the new ones added.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = MergedTable(spark, f"{root}/tags", LIFECYCLE_STATE_SCHEMA, lifecycle.merge_lifecycle_states)
        self.files = MergedTable(spark, f"{root}/files", "export_file string", DataFrame.distinct)
        self.events = MergedTable(spark, f"{root}/events", presence.EVENT_SCHEMA, presence.sum_events)

    def latest(self) -> int:
        return self.table.latest()

    def lifecycles(self, version: int | None = None) -> DataFrame:
        return lifecycle.lifecycles_from_state(self.table.read(self.latest() if version is None else version))

    def conversion_rate(self, version: int | None = None) -> DataFrame:
        """Daily conversion rate over all merged reads, from the events alone."""
        return presence.rate_of_events(self.events.read(self.latest() if version is None else version))

    def merged_files(self, version: int | None = None) -> set[str]:
        rows = self.files.read(self.latest() if version is None else version).collect()
        return {r["export_file"] for r in rows}

    def merge(self, reads: DataFrame, files: list[str], base: int, target: int) -> None:
        """Write version ``target``, the one after ``base``, with the summaries of ``reads`` merged in.

        The set of merged files grows by ``files``.  The summaries are written last and make the
        version count, so a replayed batch never counts twice.
        """
        with held(lifecycle.lifecycle_state(reads)) as batch:
            self._merge_summaries(batch, files, base, target)

    def _merge_summaries(self, batch: DataFrame, files: list[str], base: int, target: int) -> None:
        before = self.table.read(base, keys=batch.select("serial"))
        after = lifecycle.merge_lifecycle_states(before, batch)
        back = presence.tag_events(lifecycle.lifecycles_from_state(before))
        back = back.withColumns({"delta": -F.col("delta"), "sold": -F.col("sold")})
        self.events.write(target, back.unionByName(presence.tag_events(lifecycle.lifecycles_from_state(after))))
        self.files.write(target, self.spark.createDataFrame([(f,) for f in files], "export_file string").coalesce(1))
        self.table.write(target, batch)


def merge_export_files(spark: SparkSession, lines: DataFrame, root: str, files_per_batch: int = 1) -> LifecycleTable:
    """Merge every not-yet-merged export file, in ascending name order, into the table.

    A stop at any point loses at most the batch in flight; the next run starts from the
    last committed version and skips the files it already holds.  A batch takes
    ``files_per_batch`` files, or more if many wait.
    """
    store = LifecycleTable(spark, root)
    done = store.merged_files()
    names = [r["export_file"] for r in lines.select("export_file").distinct().collect()]
    pending = sorted(f for f in names if f not in done)
    size = batch_size(len(pending), files_per_batch)
    for i in range(0, len(pending), size):
        batch = pending[i : i + size]
        reads = ex.export_reads(lines.where(F.col("export_file").isin(batch)))
        base = store.latest()
        store.merge(reads, batch, base, base + 1)
    return store
