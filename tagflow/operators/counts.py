"""Row counts and previews of pipeline stages, for monitoring a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def stage_counts(
    spark: SparkSession, stages: list[tuple[str, DataFrame]], weights: dict[str, str] | None = None
) -> DataFrame:
    """One row per stage: ``stage, n``.

    Each stage is counted by a global aggregate (partial counts per task, one final
    row).  ``weights`` names stages whose count is the sum of a column instead, which
    counts the rows an expansion would produce without producing them.
    """
    weights = weights or {}
    parts = []
    for name, df in stages:
        n = F.sum(weights[name]) if name in weights else F.count(F.lit(1))
        parts.append(df.agg(F.coalesce(n, F.lit(0)).cast("long").alias("n")).select(F.lit(name).alias("stage"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (ascending, nulls first), numbered by ``rank``.

    A top-n: each task keeps its best ``n`` rows and only those meet in the final sort.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)
