"""How a job that has fallen behind divides the files that wait for it."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Each batch has a fixed cost and looks through the tables that it changes, so many small
# batches cost more than the files in them.
MOST_BATCHES = 8


def batch_size(waiting: int, least: int = 1) -> int:
    """Files to a batch, ``least`` or more, so that ``waiting`` files take at most ``MOST_BATCHES`` batches."""
    return max(least, -(-waiting // MOST_BATCHES))


def arrived(spark: SparkSession, source: str, schema) -> int:
    """Number of Parquet files under ``source``."""
    return len(spark.read.schema(schema).parquet(source).inputFiles())
