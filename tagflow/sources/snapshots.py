"""Nested snapshot documents: explicit schema, scope and time bounds, flattening.

A snapshot document records one sighting of a tag.  The reader declares the nested
schema explicitly (no inference), and the scope (``value.groupId``) and the half-open
time window are plain predicates on the scan, so Parquet and most document-store
connectors receive them as pushed filters and prune nested columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.functions.timeparse import sold_flag


def _wrapped(inner: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("value", inner)])


VALUE_SCHEMA = T.StructType(
    [
        T.StructField("serialNumber", T.StringType()),
        T.StructField("groupId", T.IntegerType()),
        T.StructField("zone", _wrapped(T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("sGroup", _wrapped(T.StringType())),
        T.StructField("status", _wrapped(T.StringType())),
        T.StructField("itemcode", _wrapped(T.StringType())),
        T.StructField("brand", _wrapped(T.StringType())),
        T.StructField("department", _wrapped(T.StringType())),
        T.StructField("price", _wrapped(T.DoubleType())),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("value", VALUE_SCHEMA),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# The store's main scope and the analysis windows of the snapshot jobs.
MAIN_SCOPE = 3
QUARTER_START, QUARTER_END = "2024-01-01T00:00:00Z", "2024-04-01T00:00:00Z"
TWO_DAY_START, TWO_DAY_END = "2024-01-01T00:00:00Z", "2024-01-03T00:00:00Z"

READ_COLUMNS = ["snapshot_id", "serial", "ts", "zone", "product_group", "sold"]


def read_snapshots(
    spark: SparkSession, path: str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read snapshot documents with the explicit nested schema.

    ``fmt`` names any Spark data source: ``parquet`` and ``json`` exports, or a
    document-store connector on the classpath (its options pass through unchanged).
    """
    reader = spark.read.format(fmt).schema(SNAPSHOT_SCHEMA)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if path else reader.load()


def instant(text: str):
    """A timestamp literal for an ISO-8601 instant such as ``2024-01-01T00:00:00Z``."""
    return F.lit(text).cast("timestamp")


def within(snapshots: DataFrame, start: str, end: str, column: str = "time") -> DataFrame:
    """Keep documents with ``start <= time < end`` (half-open, instants)."""
    t = F.col(column)
    return snapshots.where((t >= instant(start)) & (t < instant(end)))


def in_scope(snapshots: DataFrame, group_id: int = MAIN_SCOPE) -> DataFrame:
    """Keep documents of one scope; a null ``groupId`` is out of every scope."""
    return snapshots.where(F.col("value.groupId") == F.lit(group_id))


def sold_only(snapshots: DataFrame) -> DataFrame:
    """Keep documents whose status is exactly ``Sold``."""
    return snapshots.where(F.col("value.status.value") == F.lit("Sold"))


def query_snapshots(snapshots: DataFrame, predicate: str) -> DataFrame:
    """Filter documents with a SQL predicate over their nested fields.

    For example ``"value.groupId = 3 AND value.status.value = 'Sold'"``; the predicate is
    an ordinary filter, so it reaches the scan like any other.
    """
    return snapshots.where(F.expr(predicate))


def flatten(snapshots: DataFrame, with_price: bool = False) -> DataFrame:
    """One sighting per document: ``snapshot_id, serial, ts, zone, product_group, sold``.

    A null ``zone``, ``zone.value`` or ``name`` gives a null zone; a null ``sGroup``
    a null group; a null status (or status struct) counts as not sold.
    """
    cols = [
        F.col("snapshot_id"),
        F.col("value.serialNumber").alias("serial"),
        F.col("time").alias("ts"),
        F.col("value.zone.value.name").alias("zone"),
        F.col("value.sGroup.value").alias("product_group"),
        sold_flag(F.col("value.status.value")).alias("sold"),
    ]
    if with_price:
        cols.append(F.col("value.price.value").alias("price"))
    return snapshots.select(*cols)


def snapshot_reads(
    snapshots: DataFrame,
    start: str = QUARTER_START,
    end: str = QUARTER_END,
    group_id: int = MAIN_SCOPE,
    sold: bool = False,
    with_price: bool = False,
) -> DataFrame:
    """Scope, window (and optionally the sold filter), then flatten."""
    docs = within(in_scope(snapshots, group_id), start, end)
    if sold:
        docs = sold_only(docs)
    return flatten(docs, with_price=with_price)
