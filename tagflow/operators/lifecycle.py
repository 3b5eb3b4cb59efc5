"""Per-tag summaries of sightings: lifecycles (exports) and states (snapshots).

A tag's reads are totally ordered by ``(ts, sold, zone, product_group, brand,
department)`` ascending, nulls first and strings in code-point order.  The first read
gives the zone; the last read gives group, brand, department and the sold flag.
Because the summary is a ``min``/``max`` of that ordering key plus a count, it is
associative: partial summaries of any split of the reads merge into the same row.
That is what lets map-side partial aggregation absorb a hot tag (one calibration tag
may hold a large share of all reads), and what the incremental and streaming jobs use
to merge batch summaries into a stored state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIFECYCLE_ORDER = ["ts", "sold", "zone", "product_group", "brand", "department"]
STATE_ORDER = ["ts", "sold", "zone", "product_group"]

LIFECYCLE_COLUMNS = [
    "serial",
    "first_ts",
    "last_ts",
    "zone",
    "product_group",
    "brand",
    "department",
    "n_reads",
    "sold",
]
STATE_COLUMNS = ["serial", "last_ts", "zone", "product_group", "sold"]


def lifecycle_state(reads: DataFrame) -> DataFrame:
    """Mergeable per-tag summary: ``serial, first, last, n_reads`` (first/last are structs)."""
    key = F.struct(*[F.col(c) for c in LIFECYCLE_ORDER])
    return reads.groupBy("serial").agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("n_reads")
    )


def merge_lifecycle_states(*states: DataFrame) -> DataFrame:
    """Merge partial summaries of the same or different tags into one per tag."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("serial").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_reads").alias("n_reads")
    )


def lifecycles_from_state(state: DataFrame) -> DataFrame:
    """Expand a summary into the lifecycle row."""
    return state.select(
        "serial",
        F.col("first.ts").alias("first_ts"),
        F.col("last.ts").alias("last_ts"),
        F.col("first.zone").alias("zone"),
        F.col("last.product_group").alias("product_group"),
        F.col("last.brand").alias("brand"),
        F.col("last.department").alias("department"),
        F.col("n_reads").cast("long").alias("n_reads"),
        F.col("last.sold").cast("int").alias("sold"),
    )


def tag_lifecycles(reads: DataFrame) -> DataFrame:
    """One lifecycle per tag: first/last time, first zone, last group, brand, department, sold, reads."""
    return lifecycles_from_state(lifecycle_state(reads))


def state_summary(reads: DataFrame, with_price: bool = False, with_count: bool = False) -> DataFrame:
    """Mergeable per-tag summary of snapshot reads: ``serial, first, last`` structs.

    ``with_count`` adds ``n_docs``, the number of reads summarised.
    """
    order = [F.col(c) for c in STATE_ORDER]
    last_key = order + ([F.col("price")] if with_price else [])
    aggs = [F.min(F.struct(*order)).alias("first"), F.max(F.struct(*last_key)).alias("last")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_docs"))
    return reads.groupBy("serial").agg(*aggs)


def states_from_summary(summary: DataFrame, with_price: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Expand a snapshot summary into ``serial, last_ts, zone, product_group, sold``.

    ``keep`` names further columns of the summary to carry along.
    """
    cols = [
        "serial",
        F.col("last.ts").alias("last_ts"),
        F.col("first.zone").alias("zone"),
        F.col("last.product_group").alias("product_group"),
        F.col("last.sold").cast("int").alias("sold"),
    ]
    if with_price:
        cols.append(F.col("last.price").alias("price"))
    return summary.select(*cols, *keep)


def tag_states(reads: DataFrame, with_price: bool = False) -> DataFrame:
    """Latest state per tag: last time, first zone, last group and sold flag."""
    return states_from_summary(state_summary(reads, with_price), with_price)


def unite_reads(*sets: DataFrame) -> DataFrame:
    """Sightings of several sources as one set of ``serial, ts, sold, zone, product_group``.

    Repeats are kept; sightings without a serial belong to no tag and go.  All sets give their
    times in the same way, with or without a time zone.
    """
    columns = ["serial", *STATE_ORDER]
    united = sets[0].select(*columns)
    for other in sets[1:]:
        united = united.unionByName(other.select(*columns))
    return united.where(F.col("serial").isNotNull())


def united_lifecycles(reads: DataFrame) -> DataFrame:
    """One lifecycle per tag of united reads: first and last time, first zone, last group and sold flag."""
    states = state_summary(reads)
    return states_from_summary(states.withColumn("first_ts", F.col("first.ts")), keep=("first_ts",))


def sold_tag_groups(lifecycles: DataFrame) -> DataFrame:
    """Sold tags with the day, zone and group their sale is counted under."""
    return lifecycles.where(F.col("sold") == 1).select(
        "serial", F.to_date("last_ts").alias("day"), "zone", "product_group"
    )


def tag_days(lifecycles: DataFrame) -> DataFrame:
    """One row per tag and calendar day from its first to its last sighting, both included."""
    return lifecycles.select(
        "serial",
        F.explode(F.sequence(F.to_date("first_ts"), F.to_date("last_ts"))).alias("day"),
        "zone",
        "product_group",
        "sold",
    )


def days_to_sale(lifecycles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long sold items stayed in the store, per zone and product group.

    For each sold tag, ``days`` = date of its last sighting - date of its first.  Per
    (zone, product_group): ``n_sold``, ``mean_days``, ``median_days`` (approximate, a value
    that occurs, rank error about 1 / accuracy) and ``max_days``.  All four aggregates
    combine partially on the map side.
    """
    days = F.datediff(F.to_date("last_ts"), F.to_date("first_ts"))
    sold = lifecycles.where(F.col("sold") == 1).select("zone", "product_group", days.alias("days"))
    return sold.groupBy("zone", "product_group").agg(
        F.count(F.lit(1)).alias("n_sold"),
        F.avg("days").alias("mean_days"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("median_days"),
        F.max("days").alias("max_days"),
    )


def seen_after_sale(reads: DataFrame) -> DataFrame:
    """Tags with a ``Sold`` read followed by later sightings whose last read is not sold.

    Such items were returned, or were read again after checkout.  One row per tag:
    ``serial, sold_ts`` (its last sold read), ``last_ts``, ``days_after_sale``, the zone
    of its first read and the group of its last read.
    """
    key = F.struct(*[F.col(c) for c in LIFECYCLE_ORDER])
    per_tag = reads.groupBy("serial").agg(
        F.max(F.when(F.col("sold") == 1, F.col("ts"))).alias("sold_ts"),
        F.min(key).alias("first"),
        F.max(key).alias("last"),
    )
    return per_tag.where(F.col("sold_ts").isNotNull() & (F.col("last.sold") == 0)).select(
        "serial",
        "sold_ts",
        F.col("last.ts").alias("last_ts"),
        F.datediff(F.to_date("last.ts"), F.to_date("sold_ts")).alias("days_after_sale"),
        F.col("first.zone").alias("zone"),
        F.col("last.product_group").alias("product_group"),
    )
