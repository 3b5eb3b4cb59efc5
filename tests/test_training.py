import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagflow.operators import encoding, linear
from tagflow.plans import exports, snapshots, training, training_sql
from tagflow.sources.model_store import load_model, save_model

from tests.oracle import assert_same


def dense(rows, d):
    x = np.zeros((len(rows), d))
    for k, act in enumerate(rows):
        x[k, act] = 1.0
    return x


def brute_force_gd(x, y, iterations, step, intercept, tol=0.001):
    """The MLlib recurrence written directly over rows."""
    if intercept:
        x = np.hstack([x, np.ones((x.shape[0], 1))])
    w = np.zeros(x.shape[1])
    if intercept:
        w[-1] = 1.0
    n = len(y)
    for t in range(1, iterations + 1):
        grad = x.T @ (x @ w - y) / n
        w_new = w - step / math.sqrt(t) * grad
        if t >= 2 and np.linalg.norm(w_new - w) < tol * max(np.linalg.norm(w_new), 1.0):
            return w_new
        w = w_new
    return w


def test_two_steps_of_the_one_field_example(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "f string, label double")
    vocab = encoding.fit_vocabulary(df, ["f"], fixed={})
    enc = encoding.one_hot(df, vocab)
    one = linear.fit_linear(enc, vocab, iterations=1, step=0.25)
    assert one.weights == pytest.approx([0.125, 0.375])
    two = linear.fit_linear(enc, vocab, iterations=2, step=0.25)
    assert two.weights == pytest.approx([0.202340, 0.607019], abs=1e-6)


@pytest.mark.parametrize("intercept, iterations, step", [(False, 100, 0.25), (True, 2500, 0.01), (True, 2000, 0.75)])
def test_trainer_matches_row_by_row_recurrence(spark, odd_dir, intercept, iterations, step):
    feats = exports.conversion_features(spark, odd_dir)
    vocab = encoding.fit_vocabulary(feats, encoding.CONVERSION_FIELDS)
    enc = encoding.one_hot(feats, vocab)
    rows = enc.select("active", "label").collect()
    x = dense([r["active"] for r in rows], vocab.size)
    y = np.array([r["label"] for r in rows])
    expected = brute_force_gd(x, y, iterations, step, intercept)
    model = linear.fit_linear(enc, vocab, iterations=iterations, step=step, intercept=intercept)
    got = np.array(model.weights + ([model.intercept] if intercept else []))
    assert np.allclose(got, expected, atol=1e-9)


def test_large_vocabulary_matches_row_by_row_recurrence(spark):
    n = 120_000
    df = spark.range(n).selectExpr("concat('tag', id) as tag", "id % 3 as kind", "cast(id % 7 as double) as label")
    vocab = encoding.fit_vocabulary(df, ["tag", "kind"], fixed={})
    assert vocab.size == n + 3
    enc = encoding.one_hot(df, vocab)
    model = linear.fit_linear(enc, vocab, iterations=5, step=0.25, intercept=True)
    rows = enc.select("active", "label").toArrow().to_pandas()
    active, y = np.stack(rows["active"]), rows["label"].to_numpy()
    w = np.append(np.zeros(vocab.size), 1.0)
    for t in range(1, 6):
        error = w[active].sum(axis=1) + w[-1] - y
        slope = np.append(np.bincount(active.ravel(), np.repeat(error, 2), vocab.size), error.sum()) / n
        w, before = w - 0.25 / math.sqrt(t) * slope, w
        assert np.linalg.norm(w - before) >= linear.TOLERANCE * max(np.linalg.norm(w), 1.0)
    assert np.allclose(model.weights + [model.intercept], w, atol=1e-12)
    scored = enc.select(F.sum(model.score("active"))).first()[0]
    assert scored == pytest.approx((w[active].sum(axis=1) + w[-1]).sum())


def test_least_squares_fitted_values(spark, odd_dir):
    rows = training.ols_conversion_fit(spark, odd_dir).collect()
    enc = training.conversion_one_hot(spark, odd_dir).collect()
    vocab_size = training.conversion_vocabulary(spark, odd_dir).count()
    x = dense([r["active"] for r in enc], vocab_size)
    y = np.array([r["label"] for r in enc])
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    expected = sorted(x @ w)
    assert np.allclose(sorted(r["fitted"] for r in rows), expected, atol=1e-8)
    # Residuals sum to zero over the rows of any one term.
    resid = y - x @ w
    assert np.allclose(x.T @ resid, 0, atol=1e-8)


def test_vocabulary_order_and_month_slots(spark):
    # Feature rows made up for the test: January only, a null zone.
    rows = [(2024, 1, 1, 5, 4, "b", "g", 0.5), (2024, 1, 2, 12, 4, None, "g", 0.2), (2023, 1, 1, 10, 2, "a", None, 1.0)]
    df = spark.createDataFrame(
        rows,
        "year int, month int, week_of_month int, day_of_month int, day_of_week int, zone string, product_group string, label double",
    )
    vocab = encoding.fit_vocabulary(df, encoding.CONVERSION_FIELDS)
    assert vocab.values("month") == [str(m) for m in range(1, 13)]
    assert vocab.values("year") == ["2023", "2024"]
    assert vocab.values("day_of_month") == ["5", "10", "12"]
    assert vocab.values("zone") == [None, "a", "b"]
    assert [e[3] for e in sorted(vocab.entries, key=lambda e: e[3])] == list(range(vocab.size))
    decoded = encoding.decode_one_hot(encoding.one_hot(df, vocab).select("active", "label"), vocab)
    assert sorted(map(tuple, decoded.collect()), key=str) == sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("name", ["conversion_vocabulary", "sales_vocabulary", "conversion_one_hot", "one_hot_decode"])
def test_encoding_jobs_match_duckdb_sql(spark, small_dir, name):
    assert_same(getattr(training, name)(spark, small_dir), getattr(training_sql, name.upper() + "_SQL"), small_dir)


def test_saved_model_scores_identically(spark, small_dir, scratch):
    feats = exports.conversion_features(spark, small_dir)
    trained = training.train_conversion(feats)
    save_model(spark, trained.model, f"{scratch}/m")
    loaded = load_model(spark, f"{scratch}/m")
    assert loaded.vocab.entries == trained.vocab.entries
    before = encoding.one_hot(feats, trained.vocab).select(trained.model.score("active").alias("p"))
    after = encoding.one_hot(feats, loaded.vocab).select(loaded.score("active").alias("p"))
    assert sorted(r[0] for r in before.collect()) == sorted(r[0] for r in after.collect())
    rows = training.model_save_reload(spark, small_dir).collect()
    assert len(rows) == feats.count()


def test_sales_weights_include_intercept(spark, small_dir):
    w = training.sales_linear_weights(spark, small_dir)
    inter = w.where(F.col("field") == "intercept").collect()
    assert len(inter) == 1 and inter[0]["value"] is None and inter[0]["pos"] is None
    assert w.count() == training.sales_vocabulary(spark, small_dir).count() + 1


def test_log10_model_predicts_in_units(spark, small_dir):
    rows = training.log10_zone_sales_model(spark, small_dir).collect()
    assert rows and all(r["actual"] > 0 for r in rows)
    assert all(abs(r["prediction"] - 10 ** r["score"]) < 1e-9 * max(1.0, r["prediction"]) for r in rows)


@pytest.mark.parametrize("measure", ["revenue", "log10"])
def test_other_measures_equal_the_row_by_row_fit(spark, small_dir, measure):
    table = snapshots.revenue_features_of if measure == "revenue" else snapshots.sales_features
    rows = [r.asDict() for r in table(spark, small_dir).collect()]
    labels = [r["label"] for r in rows]
    mean, std = np.mean(labels), np.std(labels)
    per_zone = Counter(r["zone"] for r in rows)
    rows = [r for r in rows if per_zone[r["zone"]] > 20 and r["zone"] != "Exit Gate North"]
    if measure == "revenue":
        kept = [(r, (r["label"] - mean) / std) for r in rows if (r["label"] - mean) / std < 0.25]
    else:
        kept = [(r, math.log10(r["label"])) for r in rows if r["label"] > 0]
    assert kept
    terms = sorted({(f, str(r[f])) for r, _ in kept for f in encoding.SALES_FIELDS if f != "month"})
    terms += [("month", str(m)) for m in range(1, 13)]
    at = {term: k for k, term in enumerate(terms)}
    active = [[at[f, str(r[f])] for f in encoding.SALES_FIELDS] for r, _ in kept]
    weights = brute_force_gd(dense(active, len(terms)), np.array([y for _, y in kept]), 2500, 0.01, True)
    if measure == "revenue":
        got = {(r["field"], str(r["value"])): r["weight"] for r in training.revenue_zone_sales_model(spark, small_dir).collect()}
        assert got == pytest.approx(dict(zip([*terms, ("intercept", "None")], weights)), abs=1e-9)
    else:
        key = lambda r: tuple(str(r[f]) for f in encoding.SALES_FIELDS)
        got = {key(r): r["score"] for r in training.log10_zone_sales_model(spark, small_dir).collect()}
        assert got == pytest.approx({key(r): weights[a].sum() + weights[-1] for (r, _), a in zip(kept, active)}, abs=1e-9)


def test_prepared_rows_are_below_cut_and_standardized(spark, odd_dir):
    prepared = snapshots.prepared_zone_sales(spark, odd_dir)
    assert prepared.where(F.col("label") >= 0.25).count() == 0
    assert prepared.where(F.col("zone") == "Exit Gate North").count() == 0


def test_sales_training_job_saves_settings_and_training_error(spark, small_dir):
    weights = training.zone_sales_model_training(spark, small_dir)
    path = training.zone_sales_model_path(spark, small_dir)
    model = load_model(spark, path)
    stats = snapshots.label_stats(spark, small_dir).first()
    assert model.label_transform == "zscore" and model.has_intercept
    assert model.label_mean == pytest.approx(stats["label_mean"]) and model.label_std == pytest.approx(stats["label_std"])
    err = spark.read.parquet(f"{path}/training_error").first()
    assert err["n_rows"] == snapshots.prepared_zone_sales(spark, small_dir).count()
    assert weights.where(F.col("field") == "intercept").first()["weight"] == pytest.approx(model.intercept)
