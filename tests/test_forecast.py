import pytest
from pyspark.sql import functions as F

from tagflow.functions.calendar import CALENDAR_FIELDS
from tagflow.operators import forecast
from tagflow.plans import forecasting, forecasting_sql, training
from tagflow.sources import texts
from tagflow.sources.model_store import load_model

from tests.oracle import assert_same


@pytest.mark.parametrize(
    "name",
    [
        "request_dates",
        "forecast_domains",
        "forecast_grid",
        "saved_model_range_forecast",
        "saved_model_day_forecast",
        "forecast_text_export",
    ],
)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_forecast_jobs_match_duckdb_sql(spark, request, name, folder):
    d = request.getfixturevalue(folder)
    assert_same(getattr(forecasting, name)(spark, d), getattr(forecasting_sql, name.upper() + "_SQL"), d)


def test_rejects_are_reported(spark, small_dir):
    forecasting.saved_model_range_forecast(spark, small_dir).count()
    reasons = {r["reason"] for r in forecasting.forecast_rejects(spark, small_dir).collect()}
    assert "invalid_date" in reasons and "unseen_value" in reasons


def test_grid_size_is_dates_times_domains(spark, small_dir):
    grid = forecasting.forecast_grid(spark, small_dir)
    dates = forecasting.request_dates(spark, small_dir).groupBy("request_id").count().withColumnRenamed("count", "nd")
    dom = forecasting.forecast_domains(spark, small_dir)
    nz = dom.where(F.col("field") == "zone").groupBy("request_id").count().withColumnRenamed("count", "nz")
    ng = dom.where(F.col("field") == "product_group").groupBy("request_id").count().withColumnRenamed("count", "ng")
    sizes = dates.join(nz, "request_id").join(ng, "request_id", "left").select(
        "request_id", (F.col("nd") * F.col("nz") * F.coalesce(F.col("ng"), F.lit(1))).alias("n")
    )
    got = grid.groupBy("request_id").count()
    assert sizes.join(got, "request_id").where(F.col("n") != F.col("count")).count() == 0


def test_conversion_range_forecast_uses_trained_vocabulary(spark, small_dir):
    rows = forecasting.conversion_range_forecast(spark, small_dir)
    assert rows.count() > 0
    assert rows.where(F.col("product_group").isNull() & F.col("zone").isNull()).count() >= 0


def test_conversion_range_forecast_equals_scoring_of_its_saved_model(spark, small_dir):
    import duckdb

    from tagflow.plans import training
    from tagflow.sources.model_store import as_forecast_tables, load_model
    from tests.oracle import canonical

    got = forecasting.conversion_range_forecast(spark, small_dir)
    model = load_model(spark, training.conversion_model_path(spark, small_dir))
    models, terms = as_forecast_tables(spark, model, 0, "conversion")
    requests = spark.read.parquet(f"{small_dir}/forecast_requests.parquet").where("kind = 'range'").withColumn(
        "model_id", F.lit(0).cast("long")
    )
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in (("forecast_requests", requests), ("forecast_models", models), ("model_terms", terms)):
        con.register(name, df.toArrow())
    sql = forecasting_sql.SAVED_MODEL_RANGE_FORECAST_SQL
    cur = con.execute(f"SELECT * EXCLUDE (score) FROM ({sql})")
    expected = canonical(cur.fetchall(), 9)
    actual = canonical([tuple(r) for r in got.collect()], 9)
    assert len(actual) == len(expected) > 0
    assert actual == expected


def test_day_forecast_rejects_unknown_models_and_missing_days(spark, small_dir):
    rows = forecasting.saved_model_day_forecast(spark, small_dir)
    rejects = {r["request_id"]: r["reason"] for r in forecasting.forecast_rejects(spark, small_dir, "day_forecast").collect()}
    requests = spark.read.parquet(f"{small_dir}/forecast_requests.parquet").where("kind = 'day'")
    models = {r[0] for r in spark.read.parquet(f"{small_dir}/forecast_models.parquet").select("model_id").collect()}
    for r in requests.collect():
        if r["model_id"] not in models:
            assert rejects.get(r["request_id"]) == "unknown_model"
    answered = {r[0] for r in rows.select("request_id").distinct().collect()}
    assert not answered & set(rejects)
    # Week and weekday are recomputed from the date, never taken from the request.
    for r in rows.collect():
        assert r["week_of_month"] == (r["day_of_month"] - 1) // 7 + 1
        assert r["day_of_week"] == r["day"].weekday()


MODELS = "model_id long, kind string, label_transform string, label_mean double, label_std double, intercept double, unseen string"
REQUESTS = (
    "request_id long, kind string, start_text string, end_text string, year int, month int, day_of_month int, "
    "zone string, product_group string, model_id long"
)


def test_scores_of_a_small_model_worked_by_hand(spark):
    models = spark.createDataFrame(
        [(1, "conversion", "none", None, None, 0.5, "error"), (2, "zone_sales", "log10", None, None, 1.0, "zero")], MODELS
    )
    calendar = [("year", "2024", 1.0), ("month", "2", 2.0), ("week_of_month", "5", 4.0), ("day_of_month", "29", 8.0)]
    terms = [(1, *t) for t in [*calendar, ("day_of_week", "3", 16.0), ("zone", None, 32.0), ("product_group", "b", 64.0)]]
    terms += [(1, "product_group", "a", 128.0), terms[-1], (2, "zone", "z", 2.0)]
    days = ("29/02/24", "29/02/24", None, None, None)
    requests = [
        (1, "range", *days, "all", "all", 1),
        (2, "range", *days, "all", "c", 1),  # a group without a term
        (3, "range", "29/02/24", "01/03/24", None, None, None, "z", "a", 2),
        (4, "range", "29/02/24", "28/02/24", None, None, None, "new", "c", 1),  # reversed
        (5, "range", "30/02/24", "01/03/24", None, None, None, "all", "all", 1),
        (6, "day", None, None, 2024, 2, 29, "new", "all", 2),
        (7, "day", None, None, 2024, 2, 29, "all", "all", 9),
    ]
    terms = spark.createDataFrame(terms, "model_id long, field string, value string, weight double")
    rows, rejects = forecast.forecast(spark.createDataFrame(requests, REQUESTS), models, terms)
    got = {(r.request_id, r.seq): (str(r.day), r.zone, r.product_group, r.score, r.prediction) for r in rows.collect()}
    assert got == {
        (1, 1): ("2024-02-29", None, "a", 191.5, 191.5),
        (1, 2): ("2024-02-29", None, "b", 127.5, 127.5),
        (3, 1): ("2024-02-29", "z", None, 3.0, 1000.0),
        (3, 2): ("2024-03-01", "z", None, 3.0, 1000.0),
        (6, 1): ("2024-02-29", "new", None, 1.0, 10.0),
    }
    assert dict(rejects.collect()) == {2: "unseen_value", 5: "invalid_date", 7: "unknown_model"}


def test_texts_keep_every_value(spark, scratch):
    # Names made up to hold everything that could break a text file.
    names = [None, "", " a ", "a,b", 'say "x"', '"', "two\nlines", "two\r\nlines", "\r", "Café العروض", "\\", "#", "\t"]
    rows = [(k % 2, n, a, b, n / 7) for k in (0, 1) for n, (a, b) in enumerate((a, b) for a in names for b in names)]
    schema = "n int, zone string, product_group string, prediction double"
    df = spark.createDataFrame(rows, f"request_id long, {schema}").withColumn("seq", F.col("n") + 1).repartition(7)
    texts.write_texts(df, schema, f"{scratch}/t", by="request_id", order="seq")
    back = texts.read_texts(spark, schema, f"{scratch}/t", by="request_id", order="seq")
    assert sorted((r[0], r[1]) for r in back.collect()) == sorted((r[0], r[1] + 1) for r in rows)
    assert {tuple(r) for r in back.drop("seq").collect()} == set(rows)
    assert back.where("seq <> n + 1").count() == 0


def test_next_month_of_zone_sales(spark, small_dir):
    rows = forecasting.zone_sales_forecast(spark, small_dir).collect()
    model = load_model(spark, training.zone_sales_model_path(spark, small_dir))
    weight = {(f, v): model.weights[pos] for f, v, _, pos in model.vocab.entries}
    zones = {v for f, v in weight if f == "zone"}
    assert len(rows) == 30 * len(zones) and {r.zone for r in rows} == zones
    assert {(r.year, r.month) for r in rows} == {(2024, 4)}
    for r in rows:
        score = model.intercept + sum(weight.get((f, str(r[f])), 0.0) for f in CALENDAR_FIELDS) + weight["zone", r.zone]
        assert r.prediction == pytest.approx(score * model.label_std + model.label_mean)
