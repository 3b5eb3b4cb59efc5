"""Tables kept current by batches, each of which writes about as much as it changes.

A table is a sum of its batches: rows of the same key from different batches merge into one,
in any order and grouping.  So a batch is stored as it comes and merged on reading.  To keep
readers from merging ever more batches, some versions store several: version ``n`` holds the
last ``b`` batches merged, where ``b`` is the largest power of two that divides ``n``.  A reader
then merges at most one part for each binary digit of ``n``, and a batch is written again at
most that often.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tagflow.sources.workspace import child_names, committed


def parts(version: int) -> list[int]:
    """The versions whose tables together hold batches 1 to ``version``, the newest first."""
    found = []
    while version > 0:
        found.append(version)
        version &= version - 1
    return found


class MergedTable:
    """Version ``n`` lies in ``{root}/v{n}`` and counts once its write has committed.

    ``merge`` takes rows in ``schema``, several to a key, and returns one for each key.
    Versions follow each other without gaps, and none is changed once a later one exists.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.merge = spark, root.rstrip("/"), schema, merge

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version}"

    def latest(self) -> int:
        """The newest committed version, or 0."""
        names = [n for n in child_names(self.spark, self.root) if n.startswith("v") and n[1:].isdigit()]
        for version in sorted((int(n[1:]) for n in names), reverse=True):
            if committed(self.spark, self._path(version)):
                return version
        return 0

    def _stored(self, versions: list[int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, versions))

    def read(self, version: int, keys: DataFrame | None = None) -> DataFrame:
        """The table after ``version`` batches; with ``keys``, only the rows that match their columns."""
        rows = self._stored(parts(version))
        if keys is not None:
            rows = rows.join(keys, keys.columns, "left_semi")
        return self.merge(rows)

    def write(self, version: int, batch: DataFrame) -> None:
        """Add a batch as ``version``, the one after the last.

        Writing a version again, as a replayed batch does, gives the same table.
        """
        inner = [v for v in parts(version - 1) if v > version & (version - 1)]
        rows = reduce(DataFrame.unionByName, [self._stored(inner)] if inner else [], batch)
        self.merge(rows).write.mode("overwrite").parquet(self._path(version))
