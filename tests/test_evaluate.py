import math

import pytest
from pyspark.sql import functions as F

from tagflow.operators import evaluate
from tagflow.plans import evaluation, evaluation_sql

from tests.oracle import assert_same


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (10.0,), (None,)], "v double")
    rows = evaluate.histogram(df, "v").orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 2, 0, 0, 0, 0, 0, 0, 0, 1]
    assert rows[0]["lower"] == 0.0 and rows[-1]["upper"] == pytest.approx(10.0)


def test_histogram_edges_are_not_moved_by_rounding(spark):
    # 0.3 is below 3 * 0.1 in floating point, 0.6 below 6 * 0.1.
    df = spark.createDataFrame([(i / 10,) for i in range(11)], "v double")
    rows = evaluate.histogram(df, "v").orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1] * 9 + [2]


def test_histogram_of_equal_values(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = evaluate.histogram(df, "v").orderBy("bin").collect()
    assert rows[0]["lower"] == pytest.approx(2.5) and rows[-1]["upper"] == pytest.approx(3.5)
    assert sum(r["n"] for r in rows) == 2


def test_holdout_split_matches_duckdb_sql(spark, small_dir):
    assert_same(evaluation.holdout_split(spark, small_dir), evaluation_sql.HOLDOUT_SPLIT_SQL, small_dir)


def test_holdout_split_ignores_partitioning(spark, small_dir):
    a = evaluation.holdout_split(spark, small_dir)
    b = a.repartition(7)
    assert a.exceptAll(b).count() == 0


def test_scored_rows_undo_the_zscore(spark, small_dir):
    from tagflow.plans import snapshots

    stats = snapshots.label_stats(spark, small_dir).first()
    rows = evaluation.sales_scored_rows(spark, small_dir).collect()
    for r in rows:
        assert r["prediction"] == pytest.approx(r["prediction_z"] * stats["label_std"] + stats["label_mean"])
        assert r["residual"] == pytest.approx(r["actual"] - r["prediction"])


def test_error_summaries_are_consistent(spark, small_dir):
    errors = evaluation.row_errors(spark, small_dir)
    n = errors.count()
    assert evaluation.training_error(spark, small_dir).first()["n_rows"] == n
    m = evaluation.regression_metrics(spark, small_dir).first()
    assert m["n"] == n and m["mse"] >= 0 and m["mae"] >= 0
    by_zone = evaluation.error_by_zone(spark, small_dir)
    assert by_zone.agg(F.sum("n_rows")).first()[0] == n
    pct = evaluation.error_by_month_day(spark, small_dir).where(F.col("pct") < 0).count()
    assert pct == 0


def test_error_summaries_by_hand(spark):
    rows = [
        (3, 7, "A", 3.0, 4.0),
        (3, 7, None, 2.0, 8.0),
        (3, 8, "A", 0.0, 2.0),
        (3, 9, None, 1.0, 0.0),
        (12, 1, "A", -2.0, 1.0),
        (1, 1, "B", 7.0, 8.0),
    ]
    scored = spark.createDataFrame(rows, "month int, day_of_month int, zone string, actual double, prediction double")
    errors = evaluate.row_errors(scored)
    # Against the actual value: 1/3, 3, none (actual 0), 1, 3/2, 1/7.
    assert evaluate.training_error(errors).first() == (6, pytest.approx((1 / 3 + 3 + 1 + 1.5 + 1 / 7) / 5), 5)
    assert evaluate.trimmed_error(scored, "actual", "prediction").first() == (4, pytest.approx((1 / 3 + 1 + 1.5 + 1 / 7) / 4))
    logs = [math.log(x) ** 2 for x in (5 / 4, 9 / 3, 3 / 1, 1 / 2, 9 / 8)]  # none at or below -1
    metrics = evaluate.regression_metrics(errors).first()
    assert metrics == (6, pytest.approx(52 / 6), pytest.approx(14 / 6), pytest.approx(math.sqrt(sum(logs) / 5)), 5)
    # Against the prediction: 1/4, 3/4, 1, none (prediction 0), 3, 1/8.
    by_day = {r["month_day"]: r["pct"] for r in evaluate.error_by_month_day(scored).collect()}
    assert by_day == {"3 - 7": 50, "3 - 8": 100, "3 - 9": None, "12 - 1": 300, "1 - 1": 13}
    by_zone = {r["zone"]: (r["n_rows"], r["mean_error"]) for r in evaluate.error_by_zone(scored).collect()}
    assert by_zone == {"A": (3, pytest.approx(4.25 / 3)), None: (2, 0.75), "B": (1, 0.125)}
    bins = evaluate.histogram(evaluate.residuals(scored), "residual", bins=3).orderBy("bin").collect()
    # Residuals -1, -6, -2, 1, -3, -1 in bins of 7/3 from -6 to 1.
    assert [r["n"] for r in bins] == [1, 2, 3]


def test_repeated_holdout_has_five_models_and_errors(spark, small_dir):
    w = evaluation.zone_sales_repeated_holdout(spark, small_dir)
    assert sorted(r[0] for r in w.select("repeat").distinct().collect()) == [1, 2, 3, 4, 5]
    errs = evaluation.repeated_holdout_errors(spark, small_dir).collect()
    assert len(errs) == 5
    split = evaluation.holdout_split(spark, small_dir)
    for e in errs:
        n_train = split.where((F.col("repeat") == e["repeat"]) & F.col("is_train")).count()
        assert e["n_train"] == n_train
    hist = evaluation.holdout_error_histogram(spark, small_dir).collect()
    assert sum(r["n"] for r in hist) == sum(1 for e in errs if e["test_error"] is not None)


def test_zone_series_is_in_date_order(spark, odd_dir):
    rows = evaluation.zone_prediction_series(spark, odd_dir).orderBy("seq").collect()
    days = [r["day"] for r in rows]
    assert days == sorted(days) and [r["seq"] for r in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_label_histogram_matches_duckdb_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(evaluation.label_histogram(spark, d), evaluation_sql.LABEL_HISTOGRAM_SQL, d)


def test_holdout_run_keeps_weights_and_errors_that_agree_row_by_row(spark, small_dir):
    from tagflow.operators import evaluate
    from tagflow.plans import evaluation, snapshots
    from tagflow.sources.workspace import last_run

    evaluation.zone_sales_repeated_holdout(spark, small_dir)
    run = last_run(spark, "repeated_holdout", small_dir)
    weights = {(r.repeat, r.field, r.value): r.weight for r in spark.read.parquet(f"{run}/weights").collect()}
    kept = {r.repeat: r for r in spark.read.parquet(f"{run}/errors").collect()}
    prepared = snapshots.prepared_zone_sales(spark, small_dir)
    errors = {}
    for r in evaluate.holdout_split(prepared, evaluation.HOLDOUT_REPEATS).where("not is_train").collect():
        score = sum(w for (k, f, _), w in weights.items() if k == r["repeat"] and f == "intercept")
        for field in ("year", "month", "week_of_month", "day_of_month", "day_of_week", "zone"):
            value = None if r[field] is None else str(r[field])
            score += weights.get((r["repeat"], field, value), 0.0)
        errors.setdefault(r["repeat"], []).append(abs(1 - r["label"] / score))
    assert set(errors) == set(kept)
    for k, own in errors.items():
        assert kept[k].n_test == len(own)
        assert abs(kept[k].test_error - sum(own) / len(own)) <= 1e-6 * kept[k].test_error


def test_backtest_equals_one_fit_per_month(spark, small_dir):
    from tagflow.operators import linear
    from tagflow.plans import evaluation, exports, training

    got = {(r["year"], r["month"]): r for r in evaluation.conversion_backtest(spark, small_dir).collect()}
    rows, vocab = training.encode_conversion(training.settle(exports.conversion_features(spark, small_dir)))
    all_rows = rows.collect()
    months = sorted({(r["year"], r["month"]) for r in all_rows})
    assert sorted(got) == months[1:]
    for year, month in {months[1], months[-1]}:
        earlier = rows.where(f"year * 12 + month < {year * 12 + month}")
        weights = linear.fit_linear(earlier, vocab, **training.CONVERSION_SETTINGS).weights
        tested = [r for r in all_rows if (r["year"], r["month"]) == (year, month)]
        errors = [sum(weights[p] for p in r["active"]) - r["label"] for r in tested]
        r = got[year, month]
        assert (r["n_train"], r["n_test"]) == (earlier.count(), len(tested))
        assert r["mse"] == pytest.approx(sum(e * e for e in errors) / len(errors))
        assert r["mae"] == pytest.approx(sum(map(abs, errors)) / len(errors))


def test_saved_model_accuracy_row_by_row(spark, small_dir):
    from tagflow.plans import evaluation, exports, snapshots
    from tagflow.sources.tables import table

    terms = {(t["model_id"], t["field"], t["value"]): t["weight"] for t in table(spark, small_dir, "model_terms").collect()}
    actual = {
        "conversion": exports.conversion_features(spark, small_dir).collect(),
        "zone_sales": snapshots.sales_features(spark, small_dir).collect(),
    }
    expected = {}
    for m in table(spark, small_dir, "forecast_models").collect():
        for r in actual.get(m["kind"], []):
            r = r.asDict()
            label = r.pop("label")
            found = [terms.get((m["model_id"], k, None if v is None else str(v))) for k, v in r.items()]
            entry = expected.setdefault((m["model_id"], r["year"], r["month"]), [0, []])
            entry[0] += 1
            if None in found and m["unseen"] == "error":
                continue
            p = m["intercept"] + sum(w or 0 for w in found)
            if m["label_transform"] == "zscore":
                p = p * m["label_std"] + m["label_mean"]
            elif m["label_transform"] == "log10":
                p = 10**p
            entry[1].append((p, label))
    got = {(r["model_id"], r["year"], r["month"]): r for r in evaluation.saved_model_accuracy(spark, small_dir).collect()}
    assert set(got) == set(expected) and got
    mean = lambda values: sum(values) / len(values) if values else None
    for key, (n, scored) in expected.items():
        r = got[key]
        logs = mean([(math.log1p(p) - math.log1p(a)) ** 2 for p, a in scored if p > -1])
        assert (r["n_rows"], r["n_scored"]) == (n, len(scored))
        assert r["mse"] == pytest.approx(mean([(p - a) ** 2 for p, a in scored]))
        assert r["mae"] == pytest.approx(mean([abs(p - a) for p, a in scored]))
        assert r["rmsle"] == (None if logs is None else pytest.approx(math.sqrt(logs)))
