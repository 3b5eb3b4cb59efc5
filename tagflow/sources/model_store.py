"""Saving and loading linear models as tables: terms (vocabulary and weights) and settings."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from tagflow.operators.encoding import Vocabulary
from tagflow.operators.linear import LinearModel

TERMS_SCHEMA = "field string, value string, idx int, pos int, weight double"
SETTINGS_SCHEMA = (
    "fields string, has_intercept boolean, intercept double, label_transform string, "
    "label_mean double, label_std double, settings string"
)


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Write ``{path}/terms`` (sorted vocabulary with weights) and ``{path}/settings``, both new."""
    terms = [
        (f, v, idx, pos, float(model.weights[pos]))
        for f, v, idx, pos in sorted(model.vocab.entries, key=lambda e: e[3])
    ]
    spark.createDataFrame(terms, TERMS_SCHEMA).coalesce(1).write.parquet(f"{path}/terms")
    settings = [
        (
            json.dumps(model.vocab.fields),
            model.has_intercept,
            float(model.intercept),
            model.label_transform,
            model.label_mean,
            model.label_std,
            json.dumps(model.settings),
        )
    ]
    spark.createDataFrame(settings, SETTINGS_SCHEMA).coalesce(1).write.parquet(f"{path}/settings")


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load a model saved by ``save_model``; the vocabulary comes back exactly as saved."""
    s = spark.read.parquet(f"{path}/settings").first()
    rows = spark.read.parquet(f"{path}/terms").orderBy("pos").collect()
    fields = json.loads(s["fields"])
    vocab = Vocabulary(fields, [(r["field"], r["value"], int(r["idx"]), int(r["pos"])) for r in rows])
    return LinearModel(
        vocab,
        [float(r["weight"]) for r in rows],
        float(s["intercept"]),
        bool(s["has_intercept"]),
        s["label_transform"],
        s["label_mean"],
        s["label_std"],
        json.loads(s["settings"]),
    )


def as_forecast_tables(spark: SparkSession, model: LinearModel, model_id: int, kind: str, unseen: str = "error"):
    """A loaded model as one-model ``forecast_models`` and ``model_terms`` tables.

    Lets a freshly trained or saved model answer requests through the same plan as the
    model tables a store keeps.
    """
    terms = spark.createDataFrame(
        [(model_id, f, v, float(model.weights[pos])) for f, v, _, pos in model.vocab.entries],
        "model_id long, field string, value string, weight double",
    )
    models = spark.createDataFrame(
        [(model_id, kind, model.label_transform, model.label_mean, model.label_std, float(model.intercept), unseen)],
        "model_id long, kind string, label_transform string, label_mean double, label_std double, "
        "intercept double, unseen string",
    )
    return models, terms
