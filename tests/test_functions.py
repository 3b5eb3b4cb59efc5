import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagflow.functions import calendar_columns, export_time, request_date, sold_flag, utc_day, utc_hour
from tagflow.functions.errors import abs_error, pct_error, squared_error, squared_log_error


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("8/5/15 9:30", dt.datetime(2015, 8, 5, 9, 30)),
        ("8/5/15 9:30:00", dt.datetime(2015, 8, 5, 9, 30)),
        ("08/01/23 04:32:17", dt.datetime(2023, 8, 1, 4, 32, 17)),
        ("01/02/95 10:30", dt.datetime(1995, 1, 2, 10, 30)),
        ("01/01/70 00:00", dt.datetime(1970, 1, 1, 0, 0)),
        ("12/31/68 23:59", dt.datetime(2068, 12, 31, 23, 59)),
        ("02/30/23 10:30", None),
        ("2023-11-05T10:15:00", None),
        ("N/A", None),
        ("#########", None),
        ("", None),
        ("8/5/15 24:00", None),
        ("8/5/15 9:3", None),
        ("8/5/15 9:30 ", None),
        ("8/5/15 9:30\n", None),
        ("8/5/15 9:30\r", None),
        (None, None),
    ],
)
def test_export_time(spark, text, expected):
    assert one(spark, export_time, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03/02/16", dt.date(2016, 2, 3)),
        ("3/2/16", dt.date(2016, 2, 3)),
        ("31/02/24", None),
        ("19/01/24", dt.date(2024, 1, 19)),
        ("01/01/99", dt.date(1999, 1, 1)),
        ("1/13/24", None),
        ("03/02/16\n", None),
        ("junk", None),
    ],
)
def test_request_date(spark, text, expected):
    assert one(spark, request_date, text) == expected


def test_sold_flag_is_exact(spark):
    rows = spark.createDataFrame([("Sold",), ("SOLD",), ("Sold ",), ("sold",), (None,)], "v string")
    assert [r[0] for r in rows.select(sold_flag("v")).collect()] == [1, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "day, expected",
    [
        (dt.date(2016, 1, 7), (2016, 1, 1, 7, 3)),
        (dt.date(2016, 1, 8), (2016, 1, 2, 8, 4)),
        (dt.date(2016, 2, 29), (2016, 2, 5, 29, 0)),
        (dt.date(2015, 8, 3), (2015, 8, 1, 3, 0)),
        (dt.date(2024, 3, 31), (2024, 3, 5, 31, 6)),
    ],
)
def test_calendar_columns(spark, day, expected):
    row = spark.createDataFrame([(day,)], "d date").select(*calendar_columns("d")).first()
    assert tuple(row) == expected


def test_utc_day_and_hour_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024-01-01T23:30:00Z",)], "s string").select(
            F.col("s").cast("timestamp").alias("t")
        )
        row = df.select(utc_day("t").alias("d"), F.date_format(utc_hour("t"), "yyyy-MM-dd HH:mm").alias("h")).first()
        assert row["d"] == dt.date(2024, 1, 1)
        # The hour shown in Los Angeles time is the UTC 23:00 instant.
        assert row["h"] == "2024-01-01 15:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_error_measures(spark):
    pairs = [(10.0, 8.0), (4.0, 5.0), (2.0, 8.0), (0.0, 1.0)]
    df = spark.createDataFrame(pairs, "a double, p double")
    row = df.agg(
        F.avg(squared_error("a", "p")).alias("mse"),
        F.avg(abs_error("a", "p")).alias("mae"),
        F.avg(squared_log_error("a", "p")).alias("msle"),
        F.avg(pct_error("a", "p", "actual")).alias("e_actual"),
        F.avg(pct_error("a", "p", "prediction")).alias("e_pred"),
    ).first()
    assert row["mse"] == pytest.approx(10.5)
    assert row["mae"] == pytest.approx(2.5)
    assert row["msle"] == pytest.approx(0.440228, abs=1e-6)
    assert row["e_actual"] == pytest.approx(1.15)
    assert row["e_pred"] == pytest.approx(0.55)


def test_squared_log_error_is_null_at_minus_one(spark):
    df = spark.createDataFrame([(-1.0, 0.0), (0.0, -2.0), (1.0, 1.0)], "a double, p double")
    assert [r[0] for r in df.select(squared_log_error("a", "p")).collect()] == [None, None, 0.0]
