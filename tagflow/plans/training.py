"""Training jobs: vocabularies, one-hot encoding, gradient-descent and least-squares fits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators import cleaning, encoding, linear
from tagflow.operators.encoding import CONVERSION_FIELDS, SALES_FIELDS, Vocabulary
from tagflow.operators.linear import LinearModel
from tagflow.plans import exports, snapshots
from tagflow.sources.files import CONVERSION_FEATURE_SCHEMA
from tagflow.sources.model_store import load_model, save_model
from tagflow.sources.workspace import finish_run, last_run, materialize, new_run

# Training settings of the two models.
CONVERSION_SETTINGS = {"iterations": 100, "step": 0.25, "intercept": False}
SALES_SETTINGS = {"iterations": 2500, "step": 0.01, "intercept": True}


@dataclass
class Trained:
    rows: DataFrame  # training rows with ``active``
    vocab: Vocabulary
    model: LinearModel


def _weights(spark: SparkSession, model: LinearModel) -> DataFrame:
    return model.weights_frame(spark)


def conversion_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the conversion model over the conversion features."""
    return encoding.fit_vocabulary_frame(exports.conversion_features(spark, data_dir), CONVERSION_FIELDS)


def sales_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the zone sales model over the prepared rows."""
    return encoding.fit_vocabulary_frame(snapshots.prepared_zone_sales(spark, data_dir), SALES_FIELDS)


def encode_conversion(features: DataFrame) -> tuple[DataFrame, Vocabulary]:
    vocab = encoding.fit_vocabulary(features, CONVERSION_FIELDS)
    return encoding.one_hot(features, vocab), vocab


def conversion_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion feature rows with their active one-hot positions."""
    rows, _ = encode_conversion(settle(exports.conversion_features(spark, data_dir)))
    return rows


def one_hot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded conversion rows decoded back into their feature columns."""
    rows, vocab = encode_conversion(settle(exports.conversion_features(spark, data_dir)))
    return encoding.decode_one_hot(rows.select("active", "label"), vocab)


def settle(df: DataFrame) -> DataFrame:
    """Materialize a feature table that several passes read.

    Feature tables are small (days x zones x groups) but derive from the whole input;
    the vocabulary, the Gram aggregation and scoring each read them, so they are
    written once to the checkpoint folder instead of being recomputed per pass.
    """
    return materialize(df)


def train_conversion(features: DataFrame, settled: bool = False) -> Trained:
    rows, vocab = encode_conversion(features if settled else settle(features))
    model = linear.fit_linear(rows, vocab, **CONVERSION_SETTINGS)
    return Trained(rows, vocab, model)


def conversion_linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the conversion model (no intercept, 100 steps at most, step 0.25)."""
    return _weights(spark, train_conversion(exports.conversion_features(spark, data_dir)).model)


def train_sales(prepared: DataFrame, stats: cleaning.LabelStats, settings: dict | None = None) -> Trained:
    vocab = encoding.fit_vocabulary(prepared, SALES_FIELDS)
    rows = encoding.one_hot(prepared, vocab)
    model = linear.fit_linear(rows, vocab, **(settings or SALES_SETTINGS))
    model.label_transform, model.label_mean, model.label_std = "zscore", stats.mean, stats.std
    return Trained(rows, vocab, model)


def sales_model(spark: SparkSession, data_dir: str) -> tuple[Trained, cleaning.LabelStats]:
    features = settle(snapshots.sales_features_of(spark, data_dir))
    stats = cleaning.label_stats(features)
    prepared = settle(cleaning.prepare_zone_sales(features, stats))
    return train_sales(prepared, stats), stats


def sales_linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the zone sales model (intercept, 2500 steps at most, step 0.01)."""
    trained, _ = sales_model(spark, data_dir)
    return _weights(spark, trained.model)


def publish_model(spark: SparkSession, data_dir: str, job: str, model: LinearModel, error: DataFrame | None = None) -> str:
    """Save a model, with its training error if given, as the job's newest version; return its folder.

    The version counts once all of it is written; until then the one before stays the newest.
    """
    run = new_run(spark, job, data_dir)
    save_model(spark, model, f"{run}/model")
    if error is not None:
        error.coalesce(1).write.parquet(f"{run}/model/training_error")
    finish_run(spark, run)
    return f"{run}/model"


def conversion_model_path(spark: SparkSession, data_dir: str) -> str:
    """The newest conversion model that the training job saved for an input folder."""
    return f"{last_run(spark, 'conversion_model', data_dir)}/model"


def zone_sales_model_path(spark: SparkSession, data_dir: str) -> str:
    """The newest zone sales model that the training job saved for an input folder."""
    return f"{last_run(spark, 'zone_sales_model', data_dir)}/model"


def conversion_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job: features from the extraction job, fit, save, reload, weights."""
    features = exports.conversion_feature_extraction(spark, data_dir)
    trained = train_conversion(features, settled=True)
    return _weights(spark, load_model(spark, publish_model(spark, data_dir, "conversion_model", trained.model)))


def zone_sales_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone sales training job: clean, fit with intercept on z-scores, save, report training error."""
    from tagflow.plans import evaluation

    trained, _ = sales_model(spark, data_dir)
    error = evaluation.training_error_of(evaluation.score_sales_rows(trained))
    return _weights(spark, load_model(spark, publish_model(spark, data_dir, "zone_sales_model", trained.model, error)))


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save, load in a fresh step, and score every feature row with the loaded model."""
    features = settle(exports.conversion_features(spark, data_dir))
    trained = train_conversion(features, settled=True)
    loaded = load_model(spark, publish_model(spark, data_dir, "conversion_model_roundtrip", trained.model))
    rows = encoding.one_hot(features, loaded.vocab)
    return rows.select(*CONVERSION_FEATURE_SCHEMA.names, loaded.score("active").alias("prediction"))


def ols_conversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fitted values of the conversion model (unique though weights are not)."""
    rows, vocab = encode_conversion(settle(exports.conversion_features(spark, data_dir)))
    model = linear.fit_least_squares(rows, vocab)
    return rows.select(*CONVERSION_FEATURE_SCHEMA.names, model.score("active").alias("fitted"))


def log10_zone_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone sales model on log10(units), scored back in units."""
    rows = settle(snapshots.supported_zone_sales(spark, data_dir).where(F.col("label") > 0))
    rows = rows.select(*SALES_FIELDS, F.col("label").alias("actual"), F.log10("label").alias("y"))
    vocab = encoding.fit_vocabulary(rows, SALES_FIELDS)
    enc = encoding.one_hot(rows, vocab)
    model = linear.fit_linear(enc, vocab, label="y", **SALES_SETTINGS)
    model.label_transform = "log10"
    score = model.score("active")
    return enc.select(*SALES_FIELDS, "actual", score.alias("score"), model.predict(score).alias("prediction"))


def revenue_zone_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone sales model with revenue as its measure."""
    features = settle(snapshots.revenue_features_of(spark, data_dir))
    stats = cleaning.label_stats(features)
    prepared = settle(cleaning.prepare_zone_sales(features, stats))
    return _weights(spark, train_sales(prepared, stats).model)
