"""Jobs over nested snapshot documents: tag states, zone sales, sales features, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.timeparse import utc_wall_time, wall_seconds
from tagflow.operators import approx, cleaning, lifecycle, presence, quality, sales
from tagflow.operators.counts import stage_counts
from tagflow.plans import exports
from tagflow.sources import snapshot_table
from tagflow.sources import snapshots as sn
from tagflow.sources.files import CONVERSION_FEATURE_SCHEMA, SALES_FEATURE_SCHEMA, export_text, read_features, write_features
from tagflow.sources.workspace import finish_run, last_run, new_run


# Bounds of the months of the first quarter, in UTC.
MONTH_STARTS = [f"2024-0{month}-01T00:00:00Z" for month in (1, 2, 3, 4)]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot documents of a data folder, read with the explicit nested schema."""
    return sn.read_snapshots(spark, f"{data_dir.rstrip('/')}/thing_snapshots.parquet")


def reads(spark: SparkSession, data_dir: str, with_price: bool = False) -> DataFrame:
    return sn.snapshot_reads(documents(spark, data_dir), with_price=with_price)


def sold_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return sn.snapshot_reads(
        documents(spark, data_dir), start=sn.TWO_DAY_START, end=sn.TWO_DAY_END, sold=True
    )


def snapshot_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scope-3 documents of January to March 2024 as flat sightings."""
    return reads(spark, data_dir)


def tag_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state per tag over all statuses."""
    return lifecycle.tag_states(reads(spark, data_dir))


def tag_states_sold_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tag state over sold documents of the two-day window (filter before summary)."""
    return lifecycle.tag_states(sold_reads(spark, data_dir))


def zone_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per UTC day and first zone; unsold groups kept with 0."""
    return sales.zone_daily_sales(lifecycle.tag_states(reads(spark, data_dir)))


def zone_daily_sales_sold_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per day and zone from the sold documents of the two-day window."""
    return sales.zone_daily_sales(lifecycle.tag_states(sold_reads(spark, data_dir)))


def zone_group_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per day, zone and product group; unsold groups kept with 0."""
    return sales.zone_group_daily_sales(lifecycle.tag_states(reads(spark, data_dir)))


def zone_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue (last-read price of sold tags) per day and zone."""
    states = lifecycle.tag_states(reads(spark, data_dir, with_price=True), with_price=True)
    return sales.zone_daily_revenue(states)


def sales_features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_features(sales.zone_daily_sales(lifecycle.tag_states(reads(spark, data_dir))))


def sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each zone-day row, units as label."""
    return sales_features_of(spark, data_dir)


def revenue_features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_features(zone_daily_revenue(spark, data_dir), measure="revenue")


def snapshot_sales_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole snapshot job: write the sales feature table and a CSV text copy of it."""
    root = new_run(spark, "sales_features", data_dir)
    write_features(sales_features_of(spark, data_dir), f"{root}/features")
    written = read_features(spark, f"{root}/features", SALES_FEATURE_SCHEMA)
    export_text(written, f"{root}/text")
    finish_run(spark, root)
    return written


def monthly_sales_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales features of each month of the quarter as its own table; load them as one.

    A tag seen in two months has a state in each.
    """
    root = new_run(spark, "monthly_sales_features", data_dir)
    paths = []
    for start, end in zip(MONTH_STARTS, MONTH_STARTS[1:]):
        docs = sn.snapshot_reads(documents(spark, data_dir), start=start, end=end)
        paths.append(f"{root}/{start[:7]}")
        write_features(sales.sales_features(sales.zone_daily_sales(lifecycle.tag_states(docs))), paths[-1])
    finish_run(spark, root)
    return read_features(spark, paths, SALES_FEATURE_SCHEMA)


def snapshot_table_query(
    spark: SparkSession,
    data_dir: str,
    start: str = sn.QUARTER_START,
    end: str = sn.QUARTER_END,
    scope: int | None = sn.MAIN_SCOPE,
    condition: str | None = "value.status.value = 'Sold'",
) -> DataFrame:
    """Store all documents by day and scope, then return those of a window and scope that meet a condition."""
    run = new_run(spark, "snapshot_table", data_dir)
    snapshot_table.store_snapshots(documents(spark, data_dir), f"{run}/documents")
    finish_run(spark, run)
    return snapshot_table.document_rows(
        snapshot_table.query_stored(spark, f"{run}/documents", start, end, scope, condition)
    )


def united_history_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion features over the exports and the snapshots together, written for training.

    A tag found in both sources has one lifecycle.
    """
    documented = reads(spark, data_dir).withColumn("ts", utc_wall_time("ts"))
    united = lifecycle.unite_reads(exports.export_reads(spark, data_dir), documented)
    features = sales.conversion_features(presence.conversion_rate(lifecycle.united_lifecycles(united)))
    run = new_run(spark, "united_conversion_features", data_dir)
    write_features(features, f"{run}/features")
    finish_run(spark, run)
    return read_features(spark, f"{run}/features", CONVERSION_FEATURE_SCHEMA)


def export_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per day and zone by the exports and by the snapshots, in the month both cover."""
    start, end = MONTH_STARTS[:2]
    exported = exports.export_reads(spark, data_dir).withColumn("ts", F.timestamp_seconds(wall_seconds("ts")))
    exported = exported.where((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp")))
    documented = sn.snapshot_reads(documents(spark, data_dir), start=start, end=end)
    sold = [sales.zone_daily_sales(lifecycle.tag_states(r)) for r in (exported, documented)]
    none = F.lit(0).cast("long")
    both = sold[0].select("day", "zone", F.col("units").alias("e"), none.alias("s")).unionByName(
        sold[1].select("day", "zone", none.alias("e"), F.col("units").alias("s"))
    )
    return (
        both.groupBy("day", "zone")
        .agg(F.sum("e").alias("export_units"), F.sum("s").alias("snapshot_units"))
        .withColumn("difference", F.col("export_units") - F.col("snapshot_units"))
    )


def snapshot_sold_sales_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-day sold-only job: write the features and the per-stage counts of the run.

    The per-tag states carry their document count and are written once to the
    checkpoint folder; the feature table and all counts derive from them, so the
    documents are read once and the counts are exact under task retries.
    """
    from tagflow.plans.training import settle

    root = new_run(spark, "sold_sales_features", data_dir)
    docs = sold_reads(spark, data_dir)
    summary = settle(lifecycle.state_summary(docs, with_count=True))
    states = lifecycle.states_from_summary(summary)
    zone_days = sales.zone_daily_sales(states)
    write_features(sales.sales_features(zone_days), f"{root}/features")
    written = read_features(spark, f"{root}/features", SALES_FEATURE_SCHEMA)
    counts = stage_counts(
        spark,
        [("documents", summary), ("tags", summary), ("zone_days", zone_days), ("features", written)],
        weights={"documents": "n_docs"},
    )
    counts.coalesce(1).write.parquet(f"{root}/stage_counts")
    finish_run(spark, root)
    return written


def sold_extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage counts recorded by the last ``snapshot_sold_sales_extraction`` run."""
    return spark.read.parquet(f"{last_run(spark, 'sold_sales_features', data_dir)}/stage_counts")


def snapshot_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each stage of the snapshot job: documents, tags, sold tags, zone-days, features."""
    from tagflow.plans.training import settle

    summary = settle(lifecycle.state_summary(reads(spark, data_dir), with_count=True))
    states = lifecycle.states_from_summary(summary)
    zone_days = sales.zone_daily_sales(states)
    return stage_counts(
        spark,
        [
            ("documents", summary),
            ("tags", summary),
            ("sold_tags", states.where(F.col("sold") == 1)),
            ("zone_days", zone_days),
            ("zone_group_days", sales.zone_group_daily_sales(states)),
            ("features", sales.sales_features(zone_days)),
        ],
        weights={"documents": "n_docs"},
    )


def snapshot_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write late documents unchanged to a late table; count on-time ones per hour and zone."""
    docs = documents(spark, data_dir)
    run = new_run(spark, "late_snapshots", data_dir)
    docs.where(quality.is_late()).write.parquet(f"{run}/late")
    finish_run(spark, run)
    return quality.on_time_hourly(docs)


def snapshot_resent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sent more than once: equal time and content under different ids."""
    return quality.resent_documents(documents(spark, data_dir))


def approx_distinct_tags_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tags per UTC day and zone (exact below 200)."""
    from tagflow.functions.timeparse import utc_day

    keyed = reads(spark, data_dir).select(utc_day("ts").alias("day"), "zone", "serial")
    return approx.approx_distinct(keyed, ["day", "zone"], "serial")


def approx_units_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of daily units per zone."""
    return approx.approx_quantiles(sales_features_of(spark, data_dir), "zone", "label")


def label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of the sales label over all feature rows."""
    return cleaning.label_stats_frame(sales_features_of(spark, data_dir))


def zone_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per zone and whether the zone has more than 20."""
    return cleaning.zone_support(sales_features_of(spark, data_dir))


def supported_zone_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of supported zones outside the deny-list."""
    return cleaning.supported_zone_sales(sales_features_of(spark, data_dir))


def prepared_zone_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, z-scored training rows of the zone sales model."""
    return cleaning.prepare_zone_sales(sales_features_of(spark, data_dir))
