"""Approximate aggregates for dashboards: distinct tags and label quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.sources.tables import bounded_broadcast
from tagflow.sources.workspace import materialize

DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_distinct(
    df: DataFrame, keys: list[str], item: str, rsd: float = 0.01, exact_below: int = 200
) -> DataFrame:
    """Distinct ``item`` per group: a HyperLogLog estimate, exact for small groups.

    The estimate is one hash aggregation with map-side partial sketches, so a hot group
    costs no more than any other.  Groups whose estimate is below ``exact_below`` are
    counted exactly in a second pass that shuffles only their rows; with ``rsd = 0.01``
    every group with fewer than 100 distinct items is among them.
    """
    # The estimates (one row per group) are read twice below, so they are written once.
    est = materialize(df.groupBy(*keys).agg(F.approx_count_distinct(item, rsd).alias("est")))
    # The small groups' keys are broadcast after a bounded count, so the rows of a hot
    # group are never shuffled to one task by the semi-join.
    small = bounded_broadcast(
        est.where(F.col("est") < exact_below).select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    )
    on = None
    for k in keys:
        cond = df[k].eqNullSafe(small[f"_s_{k}"])
        on = cond if on is None else on & cond
    exact = (
        df.join(small, on, "left_semi")
        .groupBy(*keys, item)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*keys)
        .agg(F.count(item).alias("exact"))
        .select(*[F.col(k).alias(f"_e_{k}") for k in keys], "exact")
    )
    on2 = None
    for k in keys:
        cond = est[k].eqNullSafe(exact[f"_e_{k}"])
        on2 = cond if on2 is None else on2 & cond
    return est.join(exact, on2, "left").select(
        *[est[k] for k in keys], F.coalesce(F.col("exact"), F.col("est")).cast("long").alias("est_tags")
    )


def approx_quantiles(
    df: DataFrame, key: str, value: str, probs: list[float] = DECILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key``: one row per key and probability.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank error about
    1 / accuracy) and returns values that occur in the data.
    """
    agg = df.groupBy(key).agg(F.percentile_approx(value, probs, accuracy).alias("_qs"))
    qs = F.array(*[F.lit(p) for p in probs])
    return agg.select(
        key, F.explode(F.arrays_zip(qs.alias("q"), F.col("_qs").alias("value"))).alias("_z")
    ).select(key, F.col("_z.q").alias("q"), F.col("_z.value").cast("double").alias("value"))
