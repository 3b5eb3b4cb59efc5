import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tagflow.operators import approx, lifecycle, quality, sales
from tagflow.plans import snapshots, snapshots_sql
from tagflow.sources import snapshots as sn

from tests.oracle import assert_same


def doc(i, time, serial, group_id, zone=None, sgroup=None, status=None):
    value = Row(
        serialNumber=serial,
        groupId=group_id,
        zone=None if zone is None else Row(value=Row(name=zone)),
        sGroup=None if sgroup is None else Row(value=sgroup),
        status=None if status is None else Row(value=status),
        itemcode=None,
        brand=None,
        department=None,
        price=None,
    )
    t = dt.datetime.fromisoformat(time).replace(tzinfo=dt.timezone.utc)
    return (f"id{i}", t, value, t)


@pytest.fixture()
def hand_docs(spark):
    # Snapshot documents made up for the test.
    rows = [
        doc(1, "2016-01-01T09:00:00", "T1", 3, "TV", "grp1", "InStore"),
        doc(2, "2016-01-02T10:00:00", "T1", 3, "Exit", "grp1", "Sold"),
        doc(3, "2016-01-01T11:00:00", "T2", 3),
        doc(4, "2016-01-01T12:00:00", "T3", 3, "Audio", "grp2", "Sold"),
        doc(5, "2016-01-02T12:00:00", "T3", 3, "Audio", "grp2", "InStore"),
        doc(6, "2016-01-01T13:00:00", "T4", 4, "TV", None, "Sold"),
        doc(7, "2016-01-03T00:00:00", "T5", 3, "TV", None, "Sold"),
    ]
    return spark.createDataFrame(rows, sn.SNAPSHOT_SCHEMA)


def zone_rows(df):
    return sorted(((r["day"].isoformat(), r["zone"], r["units"]) for r in df.collect()), key=str)


def test_zone_sales_all_statuses(hand_docs):
    reads = sn.snapshot_reads(hand_docs, "2016-01-01T00:00:00Z", "2016-01-03T00:00:00Z")
    got = zone_rows(sales.zone_daily_sales(lifecycle.tag_states(reads)))
    assert got == sorted([("2016-01-01", None, 0), ("2016-01-02", "Audio", 0), ("2016-01-02", "TV", 1)], key=str)


def test_zone_sales_sold_only(hand_docs):
    reads = sn.snapshot_reads(hand_docs, "2016-01-01T00:00:00Z", "2016-01-03T00:00:00Z", sold=True)
    got = zone_rows(sales.zone_daily_sales(lifecycle.tag_states(reads)))
    assert got == sorted([("2016-01-01", "Audio", 1), ("2016-01-02", "Exit", 1)], key=str)


def test_scope_and_window_reach_the_scan(spark, small_dir):
    plan = snapshots.snapshot_reads(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "groupId" in plan and "time" in plan


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_reads",
        "tag_states",
        "tag_states_sold_only",
        "zone_daily_sales",
        "zone_daily_sales_sold_only",
        "zone_group_daily_sales",
        "zone_daily_revenue",
        "sales_features",
        "snapshot_sales_extraction",
        "snapshot_table_query",
        "united_history_conversion",
        "snapshot_sold_sales_extraction",
        "snapshot_stage_counts",
        "snapshot_late_arrivals",
        "snapshot_resent_documents",
        "label_stats",
        "zone_support",
        "supported_zone_sales",
        "prepared_zone_sales",
        "monthly_sales_extraction",
        "export_snapshot_reconciliation",
    ],
)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_snapshot_jobs_match_duckdb_sql(spark, request, name, folder):
    d = request.getfixturevalue(folder)
    assert_same(getattr(snapshots, name)(spark, d), getattr(snapshots_sql, name.upper() + "_SQL"), d)


def test_zone_group_sales_roll_up_to_zone_sales(spark, odd_dir):
    by_group = snapshots.zone_group_daily_sales(spark, odd_dir).groupBy("day", "zone").agg(
        F.sum("units").cast("long").alias("units")
    )
    zone = snapshots.zone_daily_sales(spark, odd_dir)
    assert by_group.exceptAll(zone).count() == 0 and zone.exceptAll(by_group).count() == 0


def test_sold_extraction_records_stage_counts(spark, small_dir):
    feats = snapshots.snapshot_sold_sales_extraction(spark, small_dir)
    counts = {r["stage"]: r["n"] for r in snapshots.sold_extraction_counts(spark, small_dir).collect()}
    assert counts["features"] == feats.count() == counts["zone_days"]
    assert counts["documents"] >= counts["tags"] >= 1


def test_approx_distinct_is_close_and_exact_when_small(spark, odd_dir):
    from tagflow.functions.timeparse import utc_day

    keyed = snapshots.reads(spark, odd_dir).select(utc_day("ts").alias("day"), "zone", "serial")
    exact = {
        (r["day"], r["zone"]): r["n"]
        for r in keyed.groupBy("day", "zone").agg(F.countDistinct("serial").alias("n")).collect()
    }
    est = {(r["day"], r["zone"]): r["est_tags"] for r in approx.approx_distinct(keyed, ["day", "zone"], "serial").collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.15 * n


def test_approx_distinct_small_groups_exact_with_made_up_rows(spark):
    # Rows made up for the test: one big group and a few small ones, one with a null key.
    rows = [("a", f"s{i}") for i in range(3000)] + [("b", "x"), ("b", "y"), ("b", "x"), (None, "z")]
    df = spark.createDataFrame(rows, "k string, item string")
    got = {r["k"]: r["est_tags"] for r in approx.approx_distinct(df, ["k"], "item").collect()}
    assert got["b"] == 2 and got[None] == 1
    assert abs(got["a"] - 3000) <= 150


def test_approx_quantiles_rank_within_tolerance(spark, odd_dir):
    feats = snapshots.sales_features_of(spark, odd_dir)
    labels = {}
    for r in feats.select("zone", "label").collect():
        labels.setdefault(r["zone"], []).append(r["label"])
    got = approx.approx_quantiles(feats, "zone", "label").collect()
    assert len(got) == 9 * len(labels)
    for r in got:
        vals = sorted(labels[r["zone"]])
        n = len(vals)
        import math

        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert ranks, "value must occur in the zone"
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_query_snapshots_with_a_sql_predicate(hand_docs):
    got = sn.query_snapshots(hand_docs, "value.groupId = 3 AND value.status.value = 'Sold'")
    assert sorted(r["snapshot_id"] for r in got.collect()) == ["id2", "id4", "id7"]


def test_snapshots_read_from_json_documents(spark, hand_docs, scratch):
    path = f"{scratch}/docs-json"
    hand_docs.write.json(path)
    back = sn.read_snapshots(spark, path, fmt="json")
    cols = ["snapshot_id", "serial", "ts", "zone", "product_group", "sold"]
    a = sn.flatten(back).select(*cols)
    b = sn.flatten(hand_docs).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where("zone IS NULL").count() == 1


def test_late_documents_written_unchanged(spark, odd_dir):
    from tagflow.sources.workspace import last_run

    on_time = snapshots.snapshot_late_arrivals(spark, odd_dir)
    late = spark.read.parquet(f"{last_run(spark, 'late_snapshots', odd_dir)}/late")
    docs = snapshots.documents(spark, odd_dir)
    lag = F.unix_micros("ingested_at") - F.unix_micros("time")
    expected = docs.where(lag > 24 * 3600 * 1_000_000)
    assert late.columns == docs.columns
    assert late.exceptAll(expected).count() == 0 and expected.exceptAll(late).count() == 0
    assert on_time.agg(F.sum("n_docs")).first()[0] + late.count() == docs.count()


def test_sales_extraction_writes_a_text_copy(spark, small_dir):
    from tagflow.sources.files import SALES_FEATURE_SCHEMA, read_features
    from tagflow.sources.workspace import last_run

    written = snapshots.snapshot_sales_extraction(spark, small_dir)
    text = read_features(spark, f"{last_run(spark, 'sales_features', small_dir)}/text", SALES_FEATURE_SCHEMA, fmt="csv")
    assert text.exceptAll(written).count() == 0 and written.exceptAll(text).count() == 0


def test_stored_documents_fall_under_a_condition_its_opposite_or_neither(spark, odd_dir):
    from tagflow.sources import snapshot_table as st
    from tagflow.sources.workspace import last_run

    snapshots.snapshot_table_query(spark, odd_dir)
    path = f"{last_run(spark, 'snapshot_table', odd_dir)}/documents"
    docs = snapshots.documents(spark, odd_dir)
    assert spark.read.parquet(path).count() == docs.count()
    window = ("2024-01-10T06:00:00Z", "2024-02-02T00:00:00Z")
    condition = "value.price.value > 20 OR value.zone.value.name = 'Audio'"
    for scope in (3, 4, None):
        whole = st.query_stored(spark, path, *window, scope)
        parts = [st.query_stored(spark, path, *window, scope, c) for c in (condition, f"NOT ({condition})", f"({condition}) IS NULL")]
        ids = sorted(r[0] for part in parts for r in part.select("snapshot_id").collect())
        same_scope = F.col("value.groupId").eqNullSafe(F.lit(scope).cast("int"))
        expected = sorted(r[0] for r in sn.within(docs, *window).where(same_scope).select("snapshot_id").collect())
        assert ids == expected == sorted(r[0] for r in whole.select("snapshot_id").collect())
    # Day and scope select folders before any file is read.
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "_stored_day" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_united_reads_ignore_order_and_repeats(spark, odd_dir):
    from tagflow.functions.timeparse import utc_wall_time
    from tagflow.plans import exports

    sets = [exports.export_reads(spark, odd_dir), snapshots.reads(spark, odd_dir).withColumn("ts", utc_wall_time("ts"))]
    one = lifecycle.united_lifecycles(lifecycle.unite_reads(*sets))
    other = lifecycle.united_lifecycles(lifecycle.unite_reads(sets[1], sets[0], sets[1]))
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_only_repeated_rows_are_suspected(spark):
    rows = [(1, 0.0, "a"), (2, -0.0, "a"), (3, None, "a"), (4, None, "a"), (5, 1.0, None), (6, 2.0, None), (7, None, None)]
    df = spark.createDataFrame([(n, (x, y)) for n, x, y in rows], "n int, value struct<x: double, y: string>")
    assert sorted(r["n"] for r in quality.suspected_repeats(df, "value").collect()) == [1, 2, 3, 4]
