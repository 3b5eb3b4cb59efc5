"""Evaluation of zone sales models: repeatable splits, per-row errors, summaries, histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.errors import abs_error, pct_error, squared_error, squared_log_error

TRAIN_SHARE = 7  # out of 10: a 70/30 split


def split_key(repeat: Column, day: Column, zone: Column) -> Column:
    """The text hashed to split a row: ``repeat|yyyy-MM-dd|zone`` (empty zone when null)."""
    return F.concat_ws(
        "|", repeat.cast("string"), F.date_format(day, "yyyy-MM-dd"), F.coalesce(zone, F.lit(""))
    )


def is_train(key: Column, train_share: int = TRAIN_SHARE) -> Column:
    """A row trains when the first 8 hex digits of md5(key), as an integer, mod 10 < share.

    Depends only on the row's content, so splits repeat across runs, partitionings and
    engines.
    """
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(10)) < F.lit(train_share)


def holdout_split(rows: DataFrame, repeats: int = 5, train_share: int = TRAIN_SHARE) -> DataFrame:
    """Each row once per repeat ``1..repeats`` with ``repeat`` and ``is_train`` added."""
    day = F.make_date("year", "month", "day_of_month")
    exploded = rows.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    return exploded.withColumn(
        "is_train", is_train(split_key(F.col("repeat"), day, F.col("zone")), train_share)
    )


def residuals(scored: DataFrame, actual: str = "actual", pred: str = "prediction") -> DataFrame:
    """Add ``residual`` = actual - prediction."""
    return scored.withColumn("residual", F.col(actual) - F.col(pred))


def row_errors(scored: DataFrame, actual: str = "actual", pred: str = "prediction") -> DataFrame:
    """Squared, absolute, squared-log and the two relative errors of each row."""
    return scored.select(
        "*",
        squared_error(actual, pred).alias("squared_error"),
        abs_error(actual, pred).alias("abs_error"),
        squared_log_error(actual, pred).alias("squared_log_error"),
        pct_error(actual, pred, "actual").alias("pct_error_actual"),
        pct_error(actual, pred, "prediction").alias("pct_error_pred"),
    )


def training_error(errors: DataFrame) -> DataFrame:
    """Row count, mean relative error (vs actual), rows with a non-zero error."""
    e = F.col("pct_error_actual")
    return errors.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(e).alias("mean_error"),
        F.count(F.when(e.isNotNull() & (e != 0), F.lit(1))).alias("n_nonzero"),
    )


def trimmed_error(scored: DataFrame, actual: str, pred: str, cap: float = 2.0) -> DataFrame:
    """Mean relative error (vs actual) over rows whose error is below ``cap``."""
    err = pct_error(actual, pred, "actual")
    kept = scored.select(err.alias("err")).where(F.col("err") < cap)
    return kept.agg(F.count(F.lit(1)).alias("n_kept"), F.avg("err").alias("mean_error"))


def regression_metrics(errors: DataFrame) -> DataFrame:
    """MSE, MAE and RMSLE (over rows where the log error exists)."""
    return errors.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("squared_error").alias("mse"),
        F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg("squared_log_error")).alias("rmsle"),
        F.count("squared_log_error").alias("n_log"),
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between min and max; each half-open except the last, which is closed.

    When all values are equal the range is widened by 0.5 on each side.  All ``bins`` rows
    are returned, empty ones with ``n = 0``.  A value on an edge ``lo + i * w`` belongs to the
    bin above it, also where rounding leaves it less than a billionth of a width below.
    """
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    lo_hi = rng.first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"))
    w = (hi - lo) / bins
    v = F.col("v") + F.lit(w * 1e-9)
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins))

    def lower_of(b: Column) -> Column:
        return F.lit(lo) + (b - 1) * F.lit(w)

    def upper_of(b: Column) -> Column:
        return F.lit(lo) + b * F.lit(w)

    fixed = (
        F.when((guess > 1) & (v < lower_of(guess)), guess - 1)
        .when((guess < bins) & (v >= upper_of(guess)), guess + 1)
        .otherwise(guess)
    )
    counts = vals.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    b = F.col("bin")
    return edges.join(counts, "bin", "left").select(
        "bin",
        lower_of(b).alias("lower"),
        upper_of(b).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def error_by_month_day(scored: DataFrame, actual: str = "actual", pred: str = "prediction") -> DataFrame:
    """Mean |1 - actual / prediction| per month and day of month, as a rounded percentage."""
    err = pct_error(actual, pred, "prediction")
    return scored.groupBy("month", "day_of_month").agg(F.avg(err).alias("_e")).select(
        F.concat_ws(" - ", F.col("month").cast("string"), F.col("day_of_month").cast("string")).alias("month_day"),
        "month",
        "day_of_month",
        F.round(F.col("_e") * 100).cast("long").alias("pct"),
    )


def error_by_zone(scored: DataFrame, actual: str = "actual", pred: str = "prediction") -> DataFrame:
    """Row count and mean |1 - actual / prediction| per zone, null zone kept."""
    err = pct_error(actual, pred, "prediction")
    return scored.groupBy("zone").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(err).alias("mean_error"))


def zone_series(scored: DataFrame, zone: str) -> DataFrame:
    """One zone's actual and predicted values in date order, numbered from 1."""
    order = Window.orderBy("year", "month", "day_of_month")
    return scored.where(F.col("zone") == F.lit(zone)).select(
        F.row_number().over(order).cast("long").alias("seq"),
        F.make_date("year", "month", "day_of_month").alias("day"),
        "actual",
        "prediction",
    )
