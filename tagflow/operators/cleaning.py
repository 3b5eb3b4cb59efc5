"""Cleaning of zone sales features before training.

Order of steps, as the sales model needs them: label statistics over all rows, z-score,
keep zones with enough history and outside the deny-list, then drop high labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal, localcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.calendar import CALENDAR_FIELDS

# The exit gate's sightings are checkout events, not shelf demand; it is left out.
DENIED_ZONES = ("Exit Gate North",)
MIN_ZONE_ROWS = 20
MAX_Z = 0.25


@dataclass(frozen=True)
class LabelStats:
    n_rows: int
    mean: float | None
    std: float | None


_EXACT = "decimal(38,10)"


def label_stats(features: DataFrame, label: str = "label") -> LabelStats:
    """Mean and population standard deviation of the label, independent of row order.

    Spark sums the labels and their squares as decimals (exact for counts and prices),
    so the totals do not depend on partitioning or merge order; the mean and deviation
    are then derived once from the three totals and rounded once.  Double sums would vary
    in their last bits from run to run, and a label sitting on a histogram edge or on the
    z-score cut could change sides.
    """
    x = F.col(label).cast(_EXACT)
    row = features.agg(
        F.count(F.lit(1)).alias("n"), F.count(label).alias("n_x"), F.sum(x).alias("s"), F.sum(x * x).alias("q")
    ).first()
    n, n_x = int(row["n"]), int(row["n_x"])
    if n_x == 0:
        return LabelStats(n, None, None)
    with localcontext() as ctx:
        ctx.prec = 80
        s, q = Decimal(row["s"]), Decimal(row["q"])
        mean = s / n_x
        var = max(q / n_x - mean * mean, Decimal(0))
        return LabelStats(n, float(mean), float(var.sqrt()))


def label_stats_frame(features: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``n_rows, label_mean, label_std`` (population standard deviation)."""
    st = label_stats(features, label)
    return features.sparkSession.createDataFrame(
        [(st.n_rows, st.mean, st.std)], "n_rows bigint, label_mean double, label_std double"
    )


def zone_support(features: DataFrame, min_rows: int = MIN_ZONE_ROWS) -> DataFrame:
    """Rows per zone, and whether the zone has strictly more than ``min_rows``."""
    return features.groupBy("zone").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "zone", "n_rows", (F.col("n_rows") > min_rows).alias("supported")
    )


def drop_zones(df: DataFrame, zones: tuple[str, ...] | list[str]) -> DataFrame:
    """Remove rows of the named zones; names absent from the data are ignored, null stays."""
    if not zones:
        return df
    return df.where(F.col("zone").isNull() | ~F.col("zone").isin(list(zones)))


def drop_high_labels(df: DataFrame, max_z: float = MAX_Z, label: str = "label") -> DataFrame:
    """Keep rows whose label is strictly below ``max_z`` (one-sided: low outliers stay)."""
    return df.where(F.col(label) < F.lit(max_z))


def supported_zone_sales(
    features: DataFrame, min_rows: int = MIN_ZONE_ROWS, deny: tuple[str, ...] = DENIED_ZONES
) -> DataFrame:
    """Feature rows of supported zones outside the deny-list; a supported null zone stays."""
    kept = zone_support(features, min_rows).where("supported").select(F.col("zone").alias("_zone"))
    rows = features.join(kept, features["zone"].eqNullSafe(kept["_zone"]), "left_semi")
    return drop_zones(rows, deny)


def standardize(df: DataFrame, stats: LabelStats, label: str = "label", out: str = "label") -> DataFrame:
    """``(label - mean) / std``; null when the deviation is 0 or missing."""
    if stats.std is None or stats.mean is None or stats.std == 0:
        z = F.lit(None).cast("double")
    else:
        z = (F.col(label) - F.lit(stats.mean)) / F.lit(stats.std)
    return df.withColumn(out, z)


def prepare_zone_sales(
    features: DataFrame,
    stats: LabelStats | None = None,
    min_rows: int = MIN_ZONE_ROWS,
    deny: tuple[str, ...] = DENIED_ZONES,
    max_z: float = MAX_Z,
) -> DataFrame:
    """Training rows: calendar columns, zone, ``units`` (original label) and z-scored ``label``.

    Statistics come from all rows before any filter; rows with z >= ``max_z`` are dropped
    (one-sided, so low outliers stay).  With a zero deviation no row is kept.
    """
    stats = stats or label_stats(features)
    rows = supported_zone_sales(features, min_rows, deny).withColumn("units", F.col("label"))
    rows = standardize(rows, stats, label="units", out="label")
    return drop_high_labels(rows, max_z).select(*CALENDAR_FIELDS, "zone", "units", "label")
