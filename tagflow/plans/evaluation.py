"""Evaluation jobs of the zone sales model: scored rows, errors, holdouts, histograms."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.calendar import CALENDAR_FIELDS
from tagflow.operators import encoding, evaluate, linear
from tagflow.operators.forecast import score_rows
from tagflow.plans import exports, snapshots, training
from tagflow.sources.tables import table
from tagflow.sources.workspace import finish_run, new_run

HOLDOUT_REPEATS = 5
HOLDOUT_SETTINGS = {"iterations": 2000, "step": 0.75, "intercept": True}
SERIES_ZONE = "TV Wall"

SCORED_COLUMNS = [*CALENDAR_FIELDS, "zone", "actual", "prediction", "residual", "actual_z", "prediction_z"]


def score_sales_rows(trained: training.Trained) -> DataFrame:
    """Prepared rows with score (z scale) and prediction (units) under a trained model."""
    model = trained.model
    score = model.score("active")
    scored = trained.rows.select(
        *CALENDAR_FIELDS,
        "zone",
        F.col("units").alias("actual"),
        model.predict(score).alias("prediction"),
        F.col("label").alias("actual_z"),
        score.alias("prediction_z"),
    )
    return evaluate.residuals(scored).select(*SCORED_COLUMNS)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    trained, _ = training.sales_model(spark, data_dir)
    return score_sales_rows(trained)


def sales_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus predicted units of every prepared row, with residuals."""
    return _scored(spark, data_dir)


def _row_errors(scored: DataFrame) -> DataFrame:
    return evaluate.row_errors(scored).select(
        "year",
        "month",
        "day_of_month",
        "zone",
        "squared_error",
        "abs_error",
        "squared_log_error",
        "pct_error_actual",
        "pct_error_pred",
    )


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row error measures of the scored rows."""
    return _row_errors(_scored(spark, data_dir))


def training_error_of(scored: DataFrame) -> DataFrame:
    return evaluate.training_error(_row_errors(scored))


def training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, mean relative error and non-zero error rows of the training fit."""
    return training_error_of(_scored(spark, data_dir))


def trimmed_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean relative error on the z scale over rows whose error is below 2."""
    return evaluate.trimmed_error(_scored(spark, data_dir), "actual_z", "prediction_z")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, MAE and RMSLE of the scored rows."""
    return evaluate.regression_metrics(_row_errors(_scored(spark, data_dir)))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the residuals."""
    return evaluate.histogram(_scored(spark, data_dir), "residual")


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the standardized training labels."""
    return evaluate.histogram(training.settle(snapshots.prepared_zone_sales(spark, data_dir)), "label")


def error_by_month_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean relative error per month and day, as a rounded percentage."""
    return evaluate.error_by_month_day(_scored(spark, data_dir))


def error_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean relative error per zone, null zone kept."""
    return evaluate.error_by_zone(_scored(spark, data_dir))


def zone_prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted units of one zone in date order."""
    return evaluate.zone_series(_scored(spark, data_dir), SERIES_ZONE)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 assignment of prepared rows for five repeats."""
    rows = snapshots.prepared_zone_sales(spark, data_dir)
    return evaluate.holdout_split(rows, HOLDOUT_REPEATS).select(
        F.col("repeat").cast("int"), "year", "month", "day_of_month", "zone", "is_train"
    )


def _holdout(spark: SparkSession, data_dir: str):
    """One shared vocabulary, one Gram aggregation keyed by repeat, one fit per repeat."""
    prepared = training.settle(snapshots.prepared_zone_sales(spark, data_dir))
    vocab = encoding.fit_vocabulary(prepared, encoding.SALES_FIELDS)
    split = evaluate.holdout_split(encoding.one_hot(prepared, vocab), HOLDOUT_REPEATS)
    repeats = range(1, HOLDOUT_REPEATS + 1)
    grams = linear.grams_by(split.where("is_train"), vocab.size, "repeat", [*repeats])
    models = {r: linear.fit_linear(split, vocab, gram_stats=grams[r], **HOLDOUT_SETTINGS) for r in repeats}
    return split, vocab, models


def zone_sales_repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five holdout models; keep each one's weights and test error; return the weights.

    Both tables are written to the run's folder (``weights`` and ``errors``), from one fit.
    """
    split, _, models = _holdout(spark, data_dir)
    rows = [(r, f, v, w) for r, m in models.items() for f, v, _, w in m.terms()]
    weights = spark.createDataFrame(rows, "repeat int, field string, value string, weight double")
    run = new_run(spark, "repeated_holdout", data_dir)
    weights.write.parquet(f"{run}/weights")
    holdout_errors(split, models).write.parquet(f"{run}/errors")
    finish_run(spark, run)
    return weights


def repeated_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of each holdout model: mean |1 - actual_z / pred_z| over its test rows."""
    split, _, models = _holdout(spark, data_dir)
    return holdout_errors(split, models)


def holdout_errors(split: DataFrame, models: dict) -> DataFrame:
    reps = sorted(models)
    weights = encoding.constant([[float(w) for w in models[r].weights] for r in reps], "array<array<double>>")
    intercepts = F.array(*[F.lit(float(models[r].intercept)) for r in reps])
    slot = F.array_position(F.array(*[F.lit(r) for r in reps]), F.col("repeat")).cast("int")
    w_r = F.element_at(weights, slot)
    score = F.aggregate("active", F.element_at(intercepts, slot), lambda acc, p: acc + F.element_at(w_r, p + 1))
    err = F.abs(1 - F.try_divide(F.col("label"), score))
    return split.groupBy("repeat").agg(
        F.count(F.when(F.col("is_train"), F.lit(1))).alias("n_train"),
        F.count(F.when(~F.col("is_train"), F.lit(1))).alias("n_test"),
        F.avg(F.when(~F.col("is_train"), err)).alias("test_error"),
    ).select(F.col("repeat").cast("int").alias("repeat"), "n_train", "n_test", "test_error")


def holdout_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the five holdout test errors."""
    return evaluate.histogram(repeated_holdout_errors(spark, data_dir), "test_error")


def saved_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every saved model's predictions against what happened, month by month.

    A row that a strict model has no term for is counted but not scored.
    """
    models, terms = (table(spark, data_dir, name) for name in ("forecast_models", "model_terms"))
    converted = exports.conversion_features(spark, data_dir).withColumn("kind", F.lit("conversion"))
    sold = snapshots.sales_features(spark, data_dir).withColumn("kind", F.lit("zone_sales"))
    actual = converted.unionByName(sold, allowMissingColumns=True).join(models.select("model_id", "kind"), "kind")
    rows = actual.select(
        "model_id",
        F.make_date("year", "month", "day_of_month").alias("day"),
        "zone",
        "product_group",
        "label",
    )
    scored = score_rows(rows, models, terms)
    usable = F.col("prediction").isNotNull() & ~((F.col("unseen") == "error") & (F.col("n_unseen") > 0))
    p, a = F.when(usable, F.col("prediction")), F.col("label")
    log_error = F.when(p > -1, F.pow(F.log1p(p) - F.log1p(a), F.lit(2.0)))
    return scored.groupBy("model_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(p).alias("n_scored"),
        F.avg(F.pow(p - a, F.lit(2.0))).alias("mse"),
        F.avg(F.abs(p - a)).alias("mae"),
        F.sqrt(F.avg(log_error)).alias("rmsle"),
    )


def conversion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the conversion model on each month when trained on all earlier months.

    One aggregation gives the training statistics of every month; the fitted weights go back
    as a table, which the rows of each month meet in a join.
    """
    rows, vocab = training.encode_conversion(training.settle(exports.conversion_features(spark, data_dir)))
    rows = rows.withColumn("month_no", F.col("year") * 12 + F.col("month"))
    weights = []
    for month, seen in linear.earlier_grams(rows, vocab.size, "month_no").items():
        model = linear.fit_linear(rows, vocab, gram_stats=seen, **training.CONVERSION_SETTINGS)
        weights.append(pd.DataFrame({"weight": model.weights}).assign(month_no=month, n_train=seen.n, pos=range(vocab.size)))
    schema = "month_no int, n_train long, pos int, weight double"
    names = ["month_no", "n_train", "pos", "weight"]
    fitted = spark.createDataFrame(pd.concat(weights)[names] if weights else pd.DataFrame(columns=names), schema)
    scored = (
        rows.select("month_no", *CALENDAR_FIELDS, "zone", "product_group", "label", F.explode("active").alias("pos"))
        .join(fitted, ["month_no", "pos"])
        .groupBy("n_train", *CALENDAR_FIELDS, "zone", "product_group", "label")
        .agg(F.sum("weight").alias("prediction"))
    )
    error = F.col("prediction") - F.col("label")
    return scored.groupBy("year", "month", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae")
    )
