"""Loading the input tables of a data folder, and small-side join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Above this many rows a lookup table is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` (``{data_dir}/{name}.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bounded_broadcast(
    small: DataFrame, limit: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None
) -> DataFrame:
    """Mark ``small`` for broadcast only when its row count is proven to be at most ``limit``.

    ``bound`` is an optional frame with at least as many rows as ``small`` that is
    cheaper to count (for example before a de-duplication).  The check stops reading
    after ``limit + 1`` rows; beyond the limit the frame is returned unchanged and the
    planner falls back to a shuffle join.
    """
    n = (bound if bound is not None else small).limit(limit + 1).count()
    return F.broadcast(small) if n <= limit else small


def spread(df: DataFrame) -> DataFrame:
    """Spread a coarse input over the cluster's cores before CPU-heavy row work.

    A large input already arrives as many scan partitions and is returned unchanged; an
    input stored as a few big row groups is redistributed round-robin so that parsing
    does not run in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
