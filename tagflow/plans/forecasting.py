"""Forecast jobs: answer range and single-day requests from saved or freshly trained models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.calendar import CALENDAR_FIELDS
from tagflow.operators import forecast as fc
from tagflow.plans import training
from tagflow.sources.model_store import as_forecast_tables, load_model
from tagflow.sources.snapshots import QUARTER_END
from tagflow.sources.tables import table
from tagflow.sources.texts import read_texts, write_texts
from tagflow.sources.workspace import finish_run, last_run, new_run

OUTPUT = [*fc.GRID_COLUMNS, *CALENDAR_FIELDS]
TEXT_SCHEMA = ", ".join([*(f"{c} int" for c in CALENDAR_FIELDS), "zone string, product_group string, prediction double"])
TRAINED_MODEL_ID = 0


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        table(spark, data_dir, "forecast_requests"),
        table(spark, data_dir, "forecast_models"),
        table(spark, data_dir, "model_terms"),
    )


def request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates each request asks for."""
    requests, _, _ = _inputs(spark, data_dir)
    return fc.request_dates(requests)


def forecast_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zones and product groups each request resolves to."""
    requests, models, terms = _inputs(spark, data_dir)
    return fc.forecast_domains(requests, models, terms).drop("model_id")


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates x zones x groups of each request, numbered in output order."""
    requests, models, terms = _inputs(spark, data_dir)
    return fc.forecast_grid(requests, models, terms).drop("model_id")


def answer(
    spark: SparkSession, data_dir: str, job: str, requests: DataFrame, models: DataFrame, terms: DataFrame
) -> DataFrame:
    """Answer the requests; the rejected ones are written to the job's run with a reason."""
    rows, rejects = fc.forecast(requests, models, terms)
    run = new_run(spark, job, data_dir)
    rejects.write.parquet(f"{run}/rejects")
    finish_run(spark, run)
    return rows


def _answer_kind(spark: SparkSession, data_dir: str, kind: str, job: str) -> DataFrame:
    requests, models, terms = _inputs(spark, data_dir)
    rows = answer(spark, data_dir, job, requests.where(F.col("kind") == kind), models, terms)
    return rows.select(*OUTPUT, "score", "prediction")


def saved_model_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range requests answered from the saved model tables; rejects are written aside."""
    return _answer_kind(spark, data_dir, "range", "range_forecast")


def saved_model_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-day requests answered from the saved model tables; rejects are written aside."""
    return _answer_kind(spark, data_dir, "day", "day_forecast")


def forecast_rejects(spark: SparkSession, data_dir: str, job: str = "range_forecast") -> DataFrame:
    """The requests the last run of a forecast job rejected, with the reason."""
    return spark.read.parquet(f"{last_run(spark, job, data_dir)}/rejects")


def forecast_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the answer of every request as a text file of its own; return the texts as read back.

    Each run writes a folder with one file per answered request, in the forecast's order;
    the newest run is the current delivery.
    """
    requests, models, terms = _inputs(spark, data_dir)
    rows = answer(spark, data_dir, "text_forecast", requests, models, terms)
    run = new_run(spark, "forecast_texts", data_dir)
    write_texts(rows, TEXT_SCHEMA, f"{run}/texts", by="request_id", order="seq")
    finish_run(spark, run)
    return read_texts(spark, TEXT_SCHEMA, f"{run}/texts", by="request_id", order="seq")


def zone_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the zone sales model, then forecast every zone's units for the next month.

    The month is the one after the training window.  Calendar values that the model has not
    seen, such as the month itself, add nothing.
    """
    training.zone_sales_model_training(spark, data_dir)
    model = load_model(spark, training.zone_sales_model_path(spark, data_dir))
    models, terms = as_forecast_tables(spark, model, TRAINED_MODEL_ID, "zone_sales", unseen="zero")
    start = date.fromisoformat(QUARTER_END[:10])
    end = (start.replace(day=28) + timedelta(days=4)).replace(day=1) - timedelta(days=1)
    request = spark.range(1).select(
        F.col("id").alias("request_id"),
        F.lit(TRAINED_MODEL_ID).cast("long").alias("model_id"),
        F.lit("range").alias("kind"),
        *[F.lit(day.strftime("%d/%m/%y")).alias(c) for c, day in (("start_text", start), ("end_text", end))],
        *[F.lit(None).cast("int").alias(c) for c in CALENDAR_FIELDS],
        *[F.lit(fc.ALL).alias(c) for c in ("zone", "product_group")],
    )
    rows = answer(spark, data_dir, "zone_sales_forecast", request, models, terms)
    return rows.select("day", "zone", *CALENDAR_FIELDS, "prediction")


def conversion_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the conversion model, load it, and answer every range request with it.

    The loaded model (its saved, sorted vocabulary and weights) becomes a one-model term
    table, so requests are resolved and scored by the same plan as the store's saved
    models; a value outside the vocabulary rejects its request.
    """
    training.conversion_model_training(spark, data_dir)
    model = load_model(spark, training.conversion_model_path(spark, data_dir))
    models, terms = as_forecast_tables(spark, model, TRAINED_MODEL_ID, "conversion")
    requests = table(spark, data_dir, "forecast_requests").where(F.col("kind") == "range")
    requests = requests.withColumn("model_id", F.lit(TRAINED_MODEL_ID).cast("long"))
    return answer(spark, data_dir, "conversion_forecast", requests, models, terms).select(*OUTPUT, "prediction")
