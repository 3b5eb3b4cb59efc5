import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagflow.operators import lifecycle, presence, sales
from tagflow.plans import exports, exports_sql
from tagflow.sources import exports as ex

from tests.oracle import assert_same

HEADER = "epc,event_time,reader,antenna,status,zone,rssi,product_group,sku,price,store,brand,description,department"


def line(serial, ts, status, zone, group, brand="B1", dept="D1", desc="plain"):
    return f"{serial},{ts},R1,1,{status},{zone},-50.0,{group},SKU1,9.99,ST-014,{brand},{desc},{dept}"


def lines_frame(spark, files):
    rows = [(f, i + 1, text) for f, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "export_file string, line_no long, line string")


@pytest.fixture()
def hand_lines(spark):
    # Sightings made up for the test: two files, both time formats, a returned item,
    # a regrouped item read out of order, a null zone.
    return lines_frame(
        spark,
        {
            "a.csv": [
                HEADER,
                line("A", "08/01/15 09:00", "InStore", "TV", "grp1"),
                line("A", "08/03/15 17:30:15", "Sold", "Exit", "grp1"),
                line("B", "08/02/15 10:00", "InStore", "TV", "grp1"),
                line("B", "08/04/15 10:00", "InStore", "TV", "grp1"),
                line("C", "08/03/15 12:00", "Sold", "TV", "grp1", brand="B2"),
            ],
            "b.csv": [
                HEADER,
                line("D", "08/01/15 08:00", "InStore", "Audio", "grp1", brand="B2", dept="D2"),
                line("D", "08/03/15 08:00", "InStore", "Audio", "grp2", brand="B2", dept="D2"),
                line("D", "08/02/15 08:00", "Sold", "Exit", "grp1", brand="B2", dept="D2"),
                line("E", "08/03/15 11:00", "Sold", "", "grp2", brand="B3", dept="D2"),
            ],
        },
    )


def test_lifecycles_of_hand_worked_reads(hand_lines):
    lc = lifecycle.tag_lifecycles(ex.export_reads(hand_lines))
    got = {r["serial"]: r for r in lc.collect()}
    expect = {
        "A": (1, 3, "TV", "grp1", 2, 1),
        "B": (2, 4, "TV", "grp1", 2, 0),
        "C": (3, 3, "TV", "grp1", 1, 1),
        "D": (1, 3, "Audio", "grp2", 3, 0),
        "E": (3, 3, None, "grp2", 1, 1),
    }
    assert set(got) == set(expect)
    for s, (first, last, zone, group, n, sold) in expect.items():
        r = got[s]
        assert (r["first_ts"].day, r["last_ts"].day, r["zone"], r["product_group"], r["n_reads"], r["sold"]) == (
            first,
            last,
            zone,
            group,
            n,
            sold,
        )


def test_presence_and_conversion_of_hand_worked_reads(hand_lines):
    lc = lifecycle.tag_lifecycles(ex.export_reads(hand_lines))
    assert lifecycle.tag_days(lc).count() == 11
    pres = {(r["day"].day, r["zone"], r["product_group"]): r["n_present"] for r in presence.daily_presence(lc).collect()}
    assert pres == {
        (1, "TV", "grp1"): 1,
        (2, "TV", "grp1"): 2,
        (3, "TV", "grp1"): 3,
        (4, "TV", "grp1"): 1,
        (1, "Audio", "grp2"): 1,
        (2, "Audio", "grp2"): 1,
        (3, "Audio", "grp2"): 1,
        (3, None, "grp2"): 1,
    }
    rate = {(r["day"], r["zone"]): r["conversion_rate"] for r in presence.conversion_rate(lc).collect()}
    assert rate == {(dt.date(2015, 8, 3), "TV"): pytest.approx(2 / 3), (dt.date(2015, 8, 3), None): 1.0}
    assert presence.conversion_rate(lc, include_zero=True).count() == 8
    feats = sales.conversion_features(presence.conversion_rate(lc)).where(F.col("zone") == "TV").first()
    assert tuple(feats)[:5] == (2015, 8, 1, 3, 0)


def test_quote_aware_split_and_rejects(spark):
    # Lines made up for the test, covering quoting, short rows and bad times.
    lines = lines_frame(
        spark,
        {
            "q.csv": [
                HEADER,
                line("Q1", "1/2/24 3:04", "Sold", "TV", "g", desc='"a, ""b"", c"'),
                "",
                "S1,1/2/24 3:04,R",
                line("", "1/2/24 3:04", "Sold", "TV", "g"),
                line("T1", "2024-01-02T03:04:00", "Sold", "TV", "g"),
                HEADER.upper(),
                HEADER,
                line("X1", "1/2/24 3:04", "Sold ", " Audio", "g") + ",extra",
            ]
        },
    )
    reads = {r["serial"]: r for r in ex.export_reads(lines).collect()}
    assert set(reads) == {"Q1", "X1"}
    assert reads["Q1"]["department"] == "D1" and reads["Q1"]["sold"] == 1
    assert reads["X1"]["zone"] == " Audio" and reads["X1"]["sold"] == 0
    rejects = {r["line_no"]: r["reason"] for r in ex.export_rejects(lines).collect()}
    assert rejects == {3: "short", 4: "short", 5: "no_serial", 6: "bad_time", 7: "bad_time"}


def test_every_line_ends_in_exactly_one_place(spark, odd_dir):
    raw = exports.lines(spark, odd_dir)
    c = ex.classify_lines(raw)
    counts = {r["outcome"]: r["count"] for r in c.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == raw.count()


def test_ingest_rerun_replaces(spark, small_dir):
    first = exports.export_reads_ingest(spark, small_dir).count()
    again = exports.export_reads_ingest(spark, small_dir).count()
    assert first == again == exports.export_reads(spark, small_dir).count()


@pytest.mark.parametrize(
    "name",
    [
        "export_reads",
        "export_line_rejects",
        "export_repeated_lines",
        "tag_lifecycles",
        "sold_tag_groups",
        "tag_days",
        "daily_presence",
        "daily_sold",
        "conversion_rate",
        "conversion_rate_with_zero",
        "conversion_features",
        "conversion_feature_extraction",
        "feature_preview",
        "feature_file_roundtrip",
        "export_stage_counts",
        "tag_dwell_by_zone",
        "zone_transition_counts",
        "returns_by_zone",
    ],
)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_export_jobs_match_duckdb_sql(spark, request, name, folder):
    d = request.getfixturevalue(folder)
    assert_same(getattr(exports, name)(spark, d), getattr(exports_sql, name.upper() + "_SQL"), d)


def test_incremental_merge_equals_batch_and_resumes(spark, odd_dir, scratch):
    from tagflow.streaming.lifecycle_merge import merge_export_files

    raw = exports.lines(spark, odd_dir)
    files = sorted(r[0] for r in raw.select("export_file").distinct().collect())
    root = f"{scratch}/merge"
    # A first run that stops after the first file.
    merge_export_files(spark, raw.where(F.col("export_file") == files[0]), root)
    # The restart sees every file and merges only the missing ones.
    store = merge_export_files(spark, raw, root)
    assert store.merged_files() == set(files)
    assert store.latest() == len(files)
    expected = exports.tag_lifecycles(spark, odd_dir)
    got = store.lifecycles()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Running again merges nothing new.
    assert merge_export_files(spark, raw, root).latest() == len(files)


def test_raw_csv_files_read_with_line_numbers(spark, scratch):
    import os

    # Export files made up for the test: two of the same name, a blank line, Windows line ends.
    files = {
        "one.csv": HEADER + "\n" + line("A", "1/2/24 3:04", "Sold", "Café Corner", "g") + "\n\n",
        "more/one.csv": "other header\n" + line("B", "1/2/24 3:05", "InStore", "TV", "g"),
        "a b+c%20.csv": HEADER + "\r\n" + line("C", "1/2/24 3:06", "Sold", "Audio", "g") + "\r\n",
    }
    os.makedirs(f"{scratch}/csv/more")
    for name, text in files.items():
        with open(f"{scratch}/csv/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    lines = ex.read_export_text(spark, f"{scratch}/csv")
    got = sorted((r["export_file"], r["line_no"], r["line"][:3]) for r in lines.collect())
    assert got == [
        ("a b+c%20.csv", 1, "epc"),
        ("a b+c%20.csv", 2, "C,1"),
        ("more/one.csv", 1, "oth"),
        ("more/one.csv", 2, "B,1"),
        ("one.csv", 1, "epc"),
        ("one.csv", 2, "A,1"),
        ("one.csv", 3, ""),
    ]
    reads = {r["serial"]: (r["zone"], r["department"]) for r in ex.export_reads(lines).collect()}
    assert reads == {"A": ("Café Corner", "D1"), "B": ("TV", "D1"), "C": ("Audio", "D1")}
    rejects = [(r["export_file"], r["line_no"], r["reason"]) for r in ex.export_rejects(lines).collect()]
    assert rejects == [("one.csv", 3, "short")]


def test_one_large_file_is_numbered_across_its_parts(spark, scratch):
    import os

    os.makedirs(f"{scratch}/csv")
    texts = [f"line {i}" + "x" * (i % 90) for i in range(1, 5001)]
    with open(f"{scratch}/csv/large.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(texts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = ex.read_export_text(spark, f"{scratch}/csv").orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r["line_no"], r["line"]) for r in got] == list(enumerate(texts, 1))


def test_days_to_sale_against_lifecycles(spark, odd_dir):
    import statistics

    lc = exports.tag_lifecycles(spark, odd_dir).where(F.col("sold") == 1).collect()
    groups = {}
    for r in lc:
        groups.setdefault((r["zone"], r["product_group"]), []).append((r["last_ts"].date() - r["first_ts"].date()).days)
    got = {(r["zone"], r["product_group"]): r for r in exports.days_to_sale(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for k, days in groups.items():
        r = got[k]
        assert r["n_sold"] == len(days) and r["max_days"] == max(days)
        assert r["mean_days"] == pytest.approx(statistics.mean(days))
        ranked = sorted(days)
        target = max(1, -(-len(days) // 2))
        ranks = [i + 1 for i, v in enumerate(ranked) if v == r["median_days"]]
        assert min(abs(x - target) for x in ranks) <= 0.01 * len(days) + 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_seen_after_sale_matches_duckdb_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(exports.seen_after_sale(spark, d), exports_sql.SEEN_AFTER_SALE_SQL, d)


def test_seen_after_sale_hand_case(hand_lines):
    from tagflow.operators import lifecycle as lc

    rows = lc.seen_after_sale(ex.export_reads(hand_lines)).collect()
    assert [(r["serial"], r["days_after_sale"], r["zone"], r["product_group"]) for r in rows] == [("D", 1, "Audio", "grp2")]


def test_ingest_quarantine_equals_rejects(spark, odd_dir):
    from tagflow.sources.workspace import last_run

    exports.export_reads_ingest(spark, odd_dir)
    quarantine = exports.ingested_rejects(spark, last_run(spark, "export_ingest", odd_dir))
    rejects = exports.export_line_rejects(spark, odd_dir)
    assert quarantine.exceptAll(rejects).count() == 0 and rejects.exceptAll(quarantine).count() == 0


def test_lifecycle_merge_does_not_depend_on_batch_order(spark, odd_dir, scratch):
    from tagflow.streaming.lifecycle_merge import LifecycleTable

    raw = exports.lines(spark, odd_dir)
    files = sorted([r[0] for r in raw.select("export_file").distinct().collect()], reverse=True)
    store = LifecycleTable(spark, f"{scratch}/reverse")
    for i, f in enumerate(files):
        store.merge(ex.export_reads(raw.where(F.col("export_file") == f)), [f], i, i + 1)
    got, expected = store.lifecycles(), exports.tag_lifecycles(spark, odd_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_second_sixty_is_no_time(spark):
    from tagflow.functions.timeparse import export_time

    texts = spark.createDataFrame([("8/5/15 9:30:60",), ("12/31/23 23:59:60",), ("8/5/15 9:30:59",)], "t string")
    assert [r[0] is None for r in texts.select(export_time("t")).collect()] == [True, True, False]


def test_a_second_run_leaves_the_first_result_readable(spark, small_dir):
    from tagflow.plans import snapshots

    jobs = [
        exports.export_reads_ingest,
        exports.conversion_feature_extraction,
        exports.feature_file_roundtrip,
        snapshots.snapshot_sales_extraction,
        snapshots.snapshot_sold_sales_extraction,
    ]
    for job in jobs:
        first = job(spark, small_dir)
        second = job(spark, small_dir)
        assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
