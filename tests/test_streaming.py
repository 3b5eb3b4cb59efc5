import uuid

from pyspark.sql import functions as F

from tagflow.plans import exports, snapshots
from tagflow.streaming import backlog, export_stream, snapshot_stream
from tagflow.streaming.lifecycle_merge import LifecycleTable, merge_export_files
from tagflow.streaming.merged_table import MergedTable, parts


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_stream_equals_batch_job_across_restart(spark, odd_dir, scratch):
    lines = exports.lines(spark, odd_dir)
    files = sorted(r[0] for r in lines.select("export_file").distinct().collect())
    source, root = f"{scratch}/src", f"{scratch}/job"
    # The first file arrives, the stream runs and stops; then the rest arrive.
    lines.where(F.col("export_file") == files[0]).write.partitionBy("export_file").parquet(source)
    export_stream.run_export_stream(spark, source, root)
    lines.where(F.col("export_file") != files[0]).repartition("export_file").write.mode("append").partitionBy(
        "export_file"
    ).parquet(source)
    got = export_stream.run_export_stream(spark, source, root)
    assert same(got, exports.conversion_features(spark, odd_dir))
    assert spark.read.parquet(f"{root}/quarantine").count() == exports.export_line_rejects(spark, odd_dir).count()


def test_snapshot_stream_equals_batch_jobs_across_restart(spark, odd_dir, scratch):
    docs = snapshots.documents(spark, odd_dir)
    chunk = F.floor(F.unix_seconds("ingested_at") / F.lit(30 * 86400))
    keyed = docs.withColumn("_c", chunk)
    chunks = sorted(r[0] for r in keyed.select("_c").distinct().collect())
    source, root = f"{scratch}/src-{uuid.uuid4().hex[:6]}", f"{scratch}/job"
    half = len(chunks) // 2
    for c in chunks[:half]:
        keyed.where(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append").parquet(source)
    snapshot_stream.run_snapshot_stream(spark, source, root)
    for c in chunks[half:]:
        keyed.where(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append").parquet(source)
    snapshot_stream.run_snapshot_stream(spark, source, root)
    assert same(snapshot_stream.current_zone_sales(spark, root), snapshots.zone_daily_sales(spark, odd_dir))
    assert same(snapshot_stream.current_tag_states(spark, root), snapshots.tag_states(spark, odd_dir))


def test_merged_table_reads_every_version_and_writes_little(spark, scratch):
    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    table, sums, stored = MergedTable(spark, f"{scratch}/t", "k long, n long", total), {}, []
    assert table.latest() == 0 and table.read(0).count() == 0
    expected = [{}]
    for version in range(1, 12):
        # Every batch has a key of its own and one that all share.
        batch = spark.createDataFrame([(version, 1), (0, version), (0, 1)], "k long, n long")
        table.write(version, batch)
        if version == 6:
            table.write(version, batch)  # replayed
        sums = {**sums, version: 1, 0: sums.get(0, 0) + version + 1}
        expected.append(sums)
        stored.append(spark.read.parquet(f"{scratch}/t/v{version}").count())
    assert table.latest() == 11 and parts(11) == [11, 10, 8]
    assert [dict(table.read(v).collect()) for v in range(12)] == expected
    assert dict(table.read(11, keys=spark.createDataFrame([(3,), (99,)], "k long")).collect()) == {3: 1}
    # Odd versions hold their own batch alone.
    assert stored[::2] == [2] * 6 and stored[7] == 9


def test_a_stopped_merge_is_repeated_without_counting_twice(spark, small_dir, scratch):
    from tagflow.sources import exports as ex

    raw = exports.lines(spark, small_dir)
    files = sorted(r[0] for r in raw.select("export_file").distinct().collect())
    half = len(files) // 2
    store = LifecycleTable(spark, f"{scratch}/m")
    for version, batch in enumerate((files[:half], files[half:])):
        reads = ex.export_reads(raw.where(F.col("export_file").isin(batch)))
        # A stop after the events leaves them without their summaries; the batch runs again.
        write, store.table.write = store.table.write, lambda *_: None
        store.merge(reads, batch, version, version + 1)
        store.table.write = write
        assert store.latest() == version
        store.merge(reads, batch, version, version + 1)
    assert same(store.lifecycles(), exports.tag_lifecycles(spark, small_dir))
    assert same(store.conversion_rate(), exports.conversion_rate(spark, small_dir))
    assert store.merged_files() == set(files)


def test_many_waiting_files_take_few_batches(spark, small_dir, scratch, monkeypatch):
    assert [backlog.batch_size(n) for n in (0, 2, 8, 9, 480)] == [1, 1, 1, 2, 60]
    assert backlog.batch_size(9, least=5) == 5
    monkeypatch.setattr(backlog, "MOST_BATCHES", 2)
    # Five export files made of two for this test, by line number.
    raw = exports.lines(spark, small_dir)
    part = F.concat("export_file", F.lit("-"), (F.col("line_no") % 3).cast("string"))
    lines = raw.withColumn("export_file", part).where(~F.endswith("export_file", F.lit("jan_b000_00.csv-2")))
    lines.repartition("export_file").write.partitionBy("export_file").parquet(f"{scratch}/src")
    got = export_stream.run_export_stream(spark, f"{scratch}/src", f"{scratch}/job")
    merged = merge_export_files(spark, lines, f"{scratch}/merge")
    assert LifecycleTable(spark, f"{scratch}/job/lifecycles").latest() == merged.latest() == 2
    assert len(merged.merged_files()) == 5
    assert same(merged.conversion_rate().select("conversion_rate"), got.select("label"))
