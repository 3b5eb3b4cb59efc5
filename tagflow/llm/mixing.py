"""Mixing sources to target weights by entropy balancing.

Each source should supply a target number of words.  Among all ways to reweight its
documents that reach the target, entropy balancing takes the one closest to taking each
document once: a document's rate is an exponential of its size, up to a cap.  The one
unknown per source solves a convex dual problem, by Newton steps over a table of how many
documents of each size a source has.  Rates are then rounded to whole copies so that the
rounding errors of a source cancel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.llm import passengers
from tagflow.sources.workspace import materialize

MAX_COPIES = 3
NEWTON_STEPS = 40
TOLERANCE = 1e-6

# Documents of one source and size that are ranked together; more are ranked in parts.
RANKED_TOGETHER = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    Sources in code point order, null last, take the ``weights`` in turn and share the sum
    of all sizes by them.  A target stops at ``cap`` times its source's size; what is left
    over is shared again by weight among the others.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(named) - 1) % len(weights))
    # In order of the level at which sources reach their cap, each source sees the level
    # that remains if all before it are capped.
    full = F.col("source_size") * F.lit(float(cap))
    by_level = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        totals.withColumn("weight", weight)
        .withColumn("fills_at", full / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
            / F.sum("weight").over(rest),
        )
        .withColumn("open_level", F.when(F.col("fills_at") > F.col("level"), F.col("level")))
        .withColumn("open_level", F.first("open_level", ignorenulls=True).over(by_level))
        .select("source", "source_size", F.coalesce(F.col("open_level") * F.col("weight"), full).alias("target"))
    )


def _rate(tilt: Column, cap: int) -> Column:
    """Copies of a document: an exponential of its size relative to its source's mean size."""
    return F.least(F.lit(float(cap)), F.exp(F.least(tilt * F.col("size") / F.col("mean_size"), F.lit(50.0))))


def balance(histogram: DataFrame, targets: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """``source, tilt``: the dual solution of each source.

    ``histogram`` has ``source, size, n, mean_size``.  A Newton step that leaves the
    bracket known to hold the solution is replaced by the bracket's middle.  All sources
    step together in one aggregation over the histogram.
    """
    state = materialize(
        targets.where("target > 0").select(
            "source",
            "target",
            F.lit(0.0).alias("tilt"),
            F.lit(-1e6).alias("low"),
            F.lit(1e6).alias("high"),
            F.lit(False).alias("done"),
        )
    )
    for _ in range(NEWTON_STEPS):
        rate = _rate(F.col("tilt"), cap)
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < cap, words * F.col("size") / F.col("mean_size")).otherwise(0.0)
        sums = (
            histogram.join(state, histogram["source"].eqNullSafe(state["source"]))
            .groupBy(state["source"], "target", "tilt", "low", "high")
            .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        )
        miss = F.col("words") - F.col("target")
        low = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - miss / F.when(F.col("slope") > 0, F.col("slope"))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        done = F.abs(miss) <= TOLERANCE * F.col("target")
        state = materialize(
            sums.select(
                "source",
                "target",
                F.when(done, F.col("tilt")).otherwise(step).alias("tilt"),
                low.alias("low"),
                high.alias("high"),
                done.alias("done"),
            )
        )
        if state.where("not done").isEmpty():
            break
    return state.select("source", "tilt")


def _round_source(sizes: pd.DataFrame, cap: int = MAX_COPIES) -> pd.DataFrame:
    """Whole copies for each size of one source, largest size first.

    What rounding one size takes too much or too little is made good by the next, smaller
    one, so the source misses its target by about its smallest size.
    """
    sizes = sizes.sort_values("size", ascending=False)
    copies = np.zeros(len(sizes), dtype=np.int64)
    owed = 0.0
    for i, (size, n, rate) in enumerate(zip(sizes["size"], sizes["n"], sizes["rate"])):
        if size:
            owed += n * size * rate
            copies[i] = min(cap * n, max(0, math.floor(owed / size + 0.5)))
            owed -= copies[i] * size
    return sizes.assign(copies=copies)[["source", "size", "n", "copies"]]


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: int = MAX_COPIES) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies`` (0 to ``cap``) of each row.

    ``docs`` needs ``doc_id, source`` and ``size``, a number of words that is not null;
    other columns pass through.  Rows without words get no copy, and so does every row of a
    source whose target is zero.  A null source is a source.  Results do not depend on how
    the rows are partitioned; of rows equal in id, source and size any may get the copies.
    """
    needed, new = ("doc_id", "source", "size"), ("source_size", "target", "copies")
    return passengers.unpack(_mix(passengers.pack(docs, *needed), weights, cap), docs.columns, *needed, new=new)


def _mix(docs: DataFrame, weights: tuple[int, ...], cap: int) -> DataFrame:
    counted = materialize(docs.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = counted.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"),
        (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size"),
    )
    targets = materialize(source_targets(totals.select("source", "source_size"), weights, cap))
    means = totals.select(F.col("source").alias("m_source"), "mean_size").where("mean_size > 0")
    histogram = counted.join(means, F.col("source").eqNullSafe(F.col("m_source"))).drop("m_source")
    tilts = balance(histogram, targets, cap).withColumnRenamed("source", "t_source")
    rated = histogram.join(tilts, F.col("source").eqNullSafe(F.col("t_source"))).select(
        "source", "size", "n", _rate(F.col("tilt"), cap).alias("rate")
    )
    plan = materialize(
        rated.groupBy("source").applyInPandas(
            lambda sizes: _round_source(sizes, cap), "source string, size long, n long, copies long"
        )
    )
    ranked = _ranked(docs, counted)
    extra = F.col("copies") - F.floor(F.col("copies") / F.col("n")) * F.col("n")
    own = F.floor(F.col("copies") / F.col("n")) + (F.col("rank") <= extra).cast("long")
    plan_of = plan.select(F.col("source").alias("p_source"), F.col("size").alias("p_size"), "n", "copies")
    target_of = targets.withColumnRenamed("source", "t_source")
    return (
        ranked.join(plan_of, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size")), "left")
        .join(target_of, F.col("source").eqNullSafe(F.col("t_source")))
        .select(*docs.columns, "source_size", "target", F.coalesce(own, F.lit(0)).cast("int").alias("copies"))
    )


def _ranked(docs: DataFrame, counted: DataFrame) -> DataFrame:
    """``docs`` with ``rank``: a shuffled order, from 1, of the rows of one source and size.

    Where very many rows share source and size, parts of them are ranked separately and
    shifted by the number of rows in earlier parts.
    """
    parts_of = counted.select(
        F.col("source").alias("c_source"),
        F.col("size").alias("c_size"),
        F.ceil(F.col("n") / RANKED_TOGETHER).alias("parts"),
    )
    same = F.col("source").eqNullSafe(F.col("c_source")) & (F.col("size") == F.col("c_size"))
    order = F.xxhash64("doc_id", "size")
    dealt = (
        docs.join(parts_of, same)
        .withColumn("_order", order)
        .withColumn("_part", F.pmod(F.shiftright("_order", 20), F.col("parts")))
        .drop("c_source", "c_size", "parts")
    )
    sizes = dealt.groupBy(F.col("source").alias("c_source"), F.col("size").alias("c_size"), F.col("_part").alias("c_part")).count()
    earlier = Window.partitionBy("c_source", "c_size").orderBy("c_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.withColumn("shift", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    within = Window.partitionBy("source", "size", "_part").orderBy("_order", "doc_id")
    return dealt.withColumn("_rank", F.row_number().over(within)).join(
        shifts, same & (F.col("_part") == F.col("c_part"))
    ).withColumn("rank", F.col("_rank") + F.col("shift"))
