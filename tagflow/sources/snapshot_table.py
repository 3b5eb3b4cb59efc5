"""Snapshot documents stored by day and scope, so that a query reads only the days it asks for.

Every document is kept whole.  Its UTC day and its scope (``value.groupId``, null included) name
the folder it lies in; a time window and a scope therefore select folders before any file is
opened, and an ordinary SQL condition filters the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.timeparse import utc_day
from tagflow.sources import snapshots as sn

# Names that a condition on the documents' own columns cannot mean by accident.
DAY, SCOPE = "_stored_day", "_stored_scope"

DOCUMENT_COLUMNS = [
    "snapshot_id",
    "time",
    "ingested_at",
    "serial",
    "zone",
    "product_group",
    "status",
    "itemcode",
    "brand",
    "department",
    "price",
]


def store_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write all documents to the new table ``path``, by day and scope.

    Spark gathers each day's documents before writing, so a day has few files, and splits the
    days that are too large for one task.
    """
    keyed = snapshots.withColumns({DAY: utc_day("time"), SCOPE: F.col("value.groupId")})
    keyed.hint("rebalance", DAY, SCOPE).write.partitionBy(DAY, SCOPE).parquet(path)


def query_stored(
    spark: SparkSession, path: str, start: str, end: str, scope: int | None, condition: str | None = None
) -> DataFrame:
    """Stored documents with ``start <= time < end``, of one scope, for which ``condition`` is true.

    ``start`` and ``end`` are instants such as ``2024-01-01T00:00:00Z``.  The condition is SQL
    over the documents' columns, nested ones included; a document goes if it is false or null.
    """
    stored = spark.read.schema(f"{sn.SNAPSHOT_SCHEMA.toDDL()}, {DAY} date, {SCOPE} int").parquet(path)
    first, last = (utc_day(sn.instant(t)) for t in (start, end))
    wanted = stored.where((F.col(DAY) >= first) & (F.col(DAY) <= last) & F.col(SCOPE).eqNullSafe(F.lit(scope).cast("int")))
    found = sn.within(wanted, start, end).drop(DAY, SCOPE)
    return sn.query_snapshots(found, condition) if condition else found


def document_rows(snapshots: DataFrame) -> DataFrame:
    """Documents as flat rows of ``DOCUMENT_COLUMNS``; null where any level of a field is null."""
    value = {"serial": "serialNumber", "zone": "zone.value.name", "product_group": "sGroup.value"}
    value |= {c: f"{c}.value" for c in ("status", "itemcode", "brand", "department", "price")}
    return snapshots.select(*[F.col(f"value.{value[c]}" if c in value else c).alias(c) for c in DOCUMENT_COLUMNS])
