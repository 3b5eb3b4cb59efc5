"""File-stream version of the CSV job: export files arrive over time.

Each micro-batch is one or more whole export files.  Its lines are classified (invalid
ones go to a quarantine table for that batch) and its reads are merged into the lifecycle
table.  A late file may extend lifecycles and change earlier days, so the table also keeps
the daily events behind the conversion features, moved by the batch's own tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators import sales
from tagflow.sources import exports as ex
from tagflow.sources.workspace import held
from tagflow.streaming.backlog import arrived, batch_size
from tagflow.streaming.lifecycle_merge import LifecycleTable

EXPORT_LINE_SCHEMA = "line_no bigint, line string, export_file string"


def start_export_stream(
    spark: SparkSession, source: str, root: str, files_per_trigger: int = 1, available_now: bool = True
):
    """Start the stream over Parquet export files under ``source`` (partitioned by ``export_file``).

    State, quarantine and the stream checkpoint live under ``root``.  With
    ``available_now`` the query processes what is there and stops.  A batch takes
    ``files_per_trigger`` files, or more if many wait at the start.
    """
    store = LifecycleTable(spark, f"{root}/lifecycles")

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("export_file", "line_no", "line")
        files = [r["export_file"] for r in lines.select("export_file").distinct().collect()]
        rejected = F.col("outcome") == "reject"
        typed = ex.classify_lines(lines).where(F.col("outcome") != "header")
        # Lines are parsed once; only the text of rejected ones is needed again.
        with held(typed.withColumn("line", F.when(rejected, F.col("line")))) as classified:
            classified.where(rejected).select(*ex.REJECT_COLUMNS).write.mode("overwrite").parquet(
                f"{root}/quarantine/batch={batch_id}"
            )
            reads = classified.where(F.col("outcome") == "read").select(*ex.READ_COLUMNS)
            store.merge(reads, files, base=batch_id, target=batch_id + 1)

    stream = (
        spark.readStream.schema(EXPORT_LINE_SCHEMA)
        .option("maxFilesPerTrigger", batch_size(arrived(spark, source, EXPORT_LINE_SCHEMA), files_per_trigger))
        .parquet(source)
    )
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_features(spark: SparkSession, root: str) -> DataFrame:
    """The conversion features after the last batch that was merged completely."""
    return sales.conversion_features(LifecycleTable(spark, f"{root}/lifecycles").conversion_rate())


def run_export_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Consume every file under ``source`` and return the current conversion features."""
    query = start_export_stream(spark, source, root)
    query.awaitTermination()
    return current_features(spark, root)
