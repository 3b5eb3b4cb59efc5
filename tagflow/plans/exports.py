"""Jobs over raw CSV export lines: typed reads, quarantine, lifecycles, conversion features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators import lifecycle, movement, presence, sales
from tagflow.operators.counts import preview, stage_counts
from tagflow.operators.quality import suspected_repeats
from tagflow.sources import exports as ex
from tagflow.sources.files import CONVERSION_FEATURE_SCHEMA, read_features, write_features
from tagflow.sources.tables import table
from tagflow.sources.workspace import finish_run, new_run, work_dir


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "tag_exports").select("export_file", "line_no", "line")


def export_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sightings of every valid export line (repeated lines kept)."""
    return ex.export_reads(lines(spark, data_dir))


def export_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither headers nor valid reads, with the first reason they fail."""
    return ex.export_rejects(lines(spark, data_dir))


def ingest_exports(spark: SparkSession, raw: DataFrame, out: str) -> tuple[str, str]:
    """Classify raw lines once and write reads and quarantine in one pass.

    The output is one table partitioned by ``outcome``; ``{out}/outcome=read`` holds the
    typed reads and ``{out}/outcome=reject`` the quarantined lines with their reason.
    Header lines are not written, and only rejects keep their raw line.  ``out`` is a new
    folder for each run.
    """
    classified = ex.classify_lines(raw).where(F.col("outcome") != "header").drop("status")
    kept = classified.withColumn("line", F.when(F.col("outcome") == "reject", F.col("line")))
    kept.write.partitionBy("outcome").parquet(out)
    return f"{out}/outcome=read", f"{out}/outcome=reject"


def ingested_reads(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("outcome") == "read").select(*ex.READ_COLUMNS)


def ingested_rejects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("outcome") == "reject").select(*ex.REJECT_COLUMNS)


def export_reads_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest job: write typed reads and the quarantine table, return the reads table."""
    out = new_run(spark, "export_ingest", data_dir)
    ingest_exports(spark, lines(spark, data_dir), out)
    finish_run(spark, out)
    return ingested_reads(spark, out)


def export_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighting lines present more than once across the exports (header and empty lines excluded)."""
    body = ex.drop_headers(lines(spark, data_dir)).where(F.col("line") != "")
    per_file = suspected_repeats(body, "line").groupBy("line", "export_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("line")
        .agg(
            F.sum("n").cast("long").alias("n_copies"),
            F.count(F.lit(1)).alias("n_files"),
            F.min("export_file").alias("first_file"),
        )
        .where(F.col("n_copies") >= 2)
    )


def _lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.tag_lifecycles(export_reads(spark, data_dir))


def tag_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lifecycle per tag over all export reads."""
    return _lifecycles(spark, data_dir)


def sold_tag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold tags with the day, zone and group of their sale."""
    return lifecycle.sold_tag_groups(_lifecycles(spark, data_dir))


def tag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lifecycle expanded to one row per calendar day."""
    return lifecycle.tag_days(_lifecycles(spark, data_dir))


def daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags present per day, zone and group."""
    return presence.daily_presence(_lifecycles(spark, data_dir))


def daily_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags sold per day, zone and group."""
    return presence.daily_sold(_lifecycles(spark, data_dir))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily conversion rate for days with at least one sale."""
    return presence.conversion_rate(_lifecycles(spark, data_dir))


def conversion_rate_with_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily conversion rate for every day with stock, zero where nothing sold."""
    return presence.conversion_rate(_lifecycles(spark, data_dir), include_zero=True)


def conversion_features_of(reads: DataFrame) -> DataFrame:
    """Reads -> lifecycles -> conversion rate -> calendar features."""
    return sales.conversion_features(presence.conversion_rate(lifecycle.tag_lifecycles(reads)))


def conversion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features and label of each conversion-rate row."""
    return conversion_features_of(export_reads(spark, data_dir))


def conversion_feature_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole CSV job: ingest lines (quarantine included), build and write the feature table."""
    root = new_run(spark, "conversion_features", data_dir)
    ingest_exports(spark, lines(spark, data_dir), f"{root}/ingest")
    features = conversion_features_of(ingested_reads(spark, f"{root}/ingest"))
    write_features(features, f"{root}/features")
    finish_run(spark, root)
    return read_features(spark, f"{root}/features", CONVERSION_FEATURE_SCHEMA)


def feature_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` conversion feature rows in calendar order, ranked."""
    order = ["year", "month", "day_of_month", "zone", "product_group"]
    return preview(conversion_features(spark, data_dir), n, order)


def feature_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the conversion features as Parquet and as CSV with a header, read both back."""
    root = new_run(spark, "feature_roundtrip", data_dir)
    write_features(conversion_features(spark, data_dir), f"{root}/columnar")
    columnar = read_features(spark, f"{root}/columnar", CONVERSION_FEATURE_SCHEMA)
    write_features(columnar, f"{root}/csv", fmt="csv")
    finish_run(spark, root)
    back = [
        columnar.select(F.lit("columnar").alias("format"), "*"),
        read_features(spark, f"{root}/csv", CONVERSION_FEATURE_SCHEMA, fmt="csv").select(
            F.lit("csv").alias("format"), "*"
        ),
    ]
    return back[0].unionByName(back[1])


def export_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each stage of the CSV job, from raw lines to conversion rows.

    The raw lines are read and classified once.  One aggregation keyed by serial builds
    the lifecycle summaries and, in the same pass, counts the header and rejected lines
    (they all fall in the null-serial group, which map-side partial aggregation collapses).
    The result is one row per tag, written to the checkpoint folder; every count comes
    from it, so the counts stay exact when tasks are retried.
    """
    from tagflow.plans.training import settle

    outcome = F.col("outcome")
    is_read = outcome == "read"
    key = F.struct(*[F.col(c) for c in lifecycle.LIFECYCLE_ORDER])
    per_tag = settle(
        ex.classify_lines(lines(spark, data_dir))
        .groupBy(F.when(is_read, F.col("serial")).alias("serial"))
        .agg(
            F.min(F.when(is_read, key)).alias("first"),
            F.max(F.when(is_read, key)).alias("last"),
            F.count(F.when(is_read, 1)).alias("n_reads"),
            F.count(F.when(outcome == "header", 1)).alias("n_header"),
            F.count(F.when(outcome == "reject", 1)).alias("n_reject"),
        )
    )
    totals = per_tag.agg(
        F.sum(F.col("n_reads") + F.col("n_header") + F.col("n_reject")).alias("lines"),
        F.sum("n_header").alias("header_lines"),
        F.sum("n_reject").alias("rejected"),
        F.sum("n_reads").alias("reads"),
    )
    line_counts = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("stage"), F.coalesce(F.col(k), F.lit(0)).cast("long").alias("n"))
                    for k in ("lines", "header_lines", "rejected", "reads")
                ]
            )
        ).alias("s")
    ).select("s.stage", "s.n")
    tags = lifecycle.lifecycles_from_state(per_tag.where(F.col("serial").isNotNull()))
    return line_counts.unionByName(
        stage_counts(
            spark,
            [
                ("tags", tags),
                ("sold_tags", tags.where(F.col("sold") == 1)),
                ("tag_days", tags.select((F.datediff(F.to_date("last_ts"), F.to_date("first_ts")) + 1).alias("n"))),
                ("presence", presence.daily_presence(tags)),
                ("conversion", presence.conversion_rate(tags)),
            ],
            weights={"tag_days": "n"},
        )
    )


def export_incremental_lifecycle_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export files, eight at a time, into a lifecycle table keyed by serial; return it.

    Files already merged by an earlier run are skipped, so re-running resumes.
    """
    from tagflow.streaming.lifecycle_merge import merge_export_files

    root = work_dir(spark, "lifecycle_merge", data_dir)
    return merge_export_files(spark, lines(spark, data_dir), root, files_per_batch=8).lifecycles()


def days_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first sighting to sale of sold tags, per zone and product group."""
    return lifecycle.days_to_sale(_lifecycles(spark, data_dir))


def seen_after_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags read again after a sale (returns and reads after checkout)."""
    return lifecycle.seen_after_sale(export_reads(spark, data_dir))


def export_folder_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sightings of every valid line of the CSV files under ``folder``."""
    return ex.export_reads(ex.read_export_text(spark, folder))


def tag_dwell_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds that each tag spends in each zone between consecutive sightings."""
    return movement.tag_dwell_by_zone(export_reads(spark, data_dir))


def zone_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag moves from zone to zone per day."""
    return movement.zone_transition_counts(export_reads(spark, data_dir))


def returns_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned tags per zone and product group."""
    return movement.returns_by_zone(ex.classify_lines(lines(spark, data_dir)).where(F.col("outcome") == "read"))
