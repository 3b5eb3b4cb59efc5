"""DuckDB statements that state what the snapshot jobs return, used to test them.

Days and hours are taken in UTC explicitly, so the statements do not depend on the
session time zone.
"""

from tagflow.plans.exports_sql import CALENDAR
from tagflow.plans.exports_sql import READS as EXPORT_READS


def _reads(start: str, end: str, sold_only: bool = False) -> str:
    sold = "AND s.value.status.value = 'Sold'" if sold_only else ""
    return f"""
SELECT s.snapshot_id, s.value.serialNumber AS serial, s.time AS ts,
       s.value.zone.value.name AS zone, s.value.sGroup.value AS product_group,
       CAST(CASE WHEN s.value.status.value = 'Sold' THEN 1 ELSE 0 END AS INT) AS sold,
       s.value.price.value AS price
FROM thing_snapshots s
WHERE s.value.groupId = 3 AND s.time >= TIMESTAMPTZ '{start}' AND s.time < TIMESTAMPTZ '{end}' {sold}
"""


READS = _reads("2024-01-01 00:00:00+00", "2024-04-01 00:00:00+00")
SOLD_READS = _reads("2024-01-01 00:00:00+00", "2024-01-03 00:00:00+00", sold_only=True)

SNAPSHOT_READS_SQL = f"SELECT snapshot_id, serial, ts, zone, product_group, sold FROM ({READS})"

_ORDER = "ts, sold, zone NULLS FIRST, product_group NULLS FIRST"


def _states(reads: str) -> str:
    return f"""
SELECT serial, max(ts) AS last_ts,
       first(zone ORDER BY {_ORDER}) AS zone,
       last(product_group ORDER BY {_ORDER}) AS product_group,
       CAST(last(sold ORDER BY {_ORDER}) AS INT) AS sold,
       last(price ORDER BY {_ORDER}, price NULLS FIRST) AS price
FROM ({reads}) GROUP BY serial
"""


STATES = _states(READS)
SOLD_STATES = _states(SOLD_READS)

TAG_STATES_SQL = f"SELECT serial, last_ts, zone, product_group, sold FROM ({STATES})"
TAG_STATES_SOLD_ONLY_SQL = f"SELECT serial, last_ts, zone, product_group, sold FROM ({SOLD_STATES})"

_DAY = "CAST(timezone('UTC', last_ts) AS DATE)"


def _zone_days(states: str) -> str:
    return f"SELECT {_DAY} AS day, zone, CAST(sum(sold) AS BIGINT) AS units FROM ({states}) GROUP BY ALL"


ZONE_DAILY_SALES = _zone_days(STATES)
ZONE_DAILY_SALES_SQL = ZONE_DAILY_SALES
ZONE_DAILY_SALES_SOLD_ONLY_SQL = _zone_days(SOLD_STATES)

ZONE_GROUP_DAILY_SALES_SQL = f"""
SELECT {_DAY} AS day, zone, product_group, CAST(sum(sold) AS BIGINT) AS units FROM ({STATES}) GROUP BY ALL
"""

ZONE_DAILY_REVENUE_SQL = f"""
SELECT {_DAY} AS day, zone, CAST(sum(sold) AS BIGINT) AS units,
       CAST(coalesce(sum(CASE WHEN sold = 1 THEN CAST(price AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS revenue
FROM ({STATES}) GROUP BY ALL
"""


def _features(zone_days: str) -> str:
    return f"SELECT {CALENDAR}, zone, CAST(units AS DOUBLE) AS label FROM ({zone_days})"


SALES_FEATURES = _features(ZONE_DAILY_SALES)
SALES_FEATURES_SQL = SALES_FEATURES
SNAPSHOT_SALES_EXTRACTION_SQL = SALES_FEATURES
SNAPSHOT_SOLD_SALES_EXTRACTION_SQL = _features(ZONE_DAILY_SALES_SOLD_ONLY_SQL)

SNAPSHOT_STAGE_COUNTS_SQL = f"""
SELECT 'documents' AS stage, count(*) AS n FROM ({READS})
UNION ALL SELECT 'tags', count(*) FROM ({STATES})
UNION ALL SELECT 'sold_tags', count(*) FROM ({STATES}) WHERE sold = 1
UNION ALL SELECT 'zone_days', count(*) FROM ({ZONE_DAILY_SALES})
UNION ALL SELECT 'zone_group_days', count(*) FROM ({ZONE_GROUP_DAILY_SALES_SQL})
UNION ALL SELECT 'features', count(*) FROM ({SALES_FEATURES})
"""

SNAPSHOT_LATE_ARRIVALS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', s.time)) AT TIME ZONE 'UTC' AS hour,
       s.value.zone.value.name AS zone, count(*) AS n_docs, count(DISTINCT s.value.serialNumber) AS n_tags
FROM thing_snapshots s
WHERE NOT (epoch_us(s.ingested_at) - epoch_us(s.time) > 86400000000)
GROUP BY ALL
"""

SNAPSHOT_RESENT_DOCUMENTS_SQL = """
SELECT any_value(s.value.serialNumber) AS serial, s.time, count(*) AS n_copies, min(snapshot_id) AS first_id,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM thing_snapshots s GROUP BY s.time, s.value HAVING count(*) >= 2
"""

LABEL_STATS = f"""
SELECT count(*) AS n_rows, avg(label) AS label_mean, stddev_pop(label) AS label_std FROM ({SALES_FEATURES})
"""
LABEL_STATS_SQL = LABEL_STATS

ZONE_SUPPORT_SQL = f"""
SELECT zone, count(*) AS n_rows, count(*) > 20 AS supported FROM ({SALES_FEATURES}) GROUP BY zone
"""

SUPPORTED_ZONE_SALES = f"""
SELECT f.* FROM ({SALES_FEATURES}) f
WHERE EXISTS (SELECT 1 FROM ({ZONE_SUPPORT_SQL}) z WHERE z.supported AND z.zone IS NOT DISTINCT FROM f.zone)
  AND (f.zone IS NULL OR f.zone <> 'Exit Gate North')
"""
SUPPORTED_ZONE_SALES_SQL = SUPPORTED_ZONE_SALES

PREPARED_ZONE_SALES = f"""
WITH st AS ({LABEL_STATS}),
z AS (SELECT year, month, week_of_month, day_of_month, day_of_week, zone, label AS units,
             (label - st.label_mean) / nullif(st.label_std, 0) AS label
      FROM ({SUPPORTED_ZONE_SALES}), st)
SELECT * FROM z WHERE label < 0.25
"""
PREPARED_ZONE_SALES_SQL = PREPARED_ZONE_SALES

_MONTHS = [_reads(f"2024-0{m}-01 00:00:00+00", f"2024-0{m + 1}-01 00:00:00+00") for m in (1, 2, 3)]

MONTHLY_SALES_EXTRACTION_SQL = " UNION ALL ".join(
    f"SELECT {CALENDAR}, zone, CAST(units AS DOUBLE) AS label FROM ({_zone_days(_states(month))})" for month in _MONTHS
)

_EXPORTED = f"""
SELECT serial, timezone('UTC', ts) AS ts, zone, product_group, sold, NULL AS price FROM ({EXPORT_READS})
WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-02-01'
"""

EXPORT_SNAPSHOT_RECONCILIATION_SQL = f"""
WITH e AS ({_zone_days(_states(_EXPORTED))}), s AS ({_zone_days(_states(_MONTHS[0]))})
SELECT coalesce(e.day, s.day) AS day, coalesce(e.zone, s.zone) AS zone,
       coalesce(e.units, 0) AS export_units, coalesce(s.units, 0) AS snapshot_units,
       coalesce(e.units, 0) - coalesce(s.units, 0) AS difference
FROM e FULL JOIN s ON e.day = s.day AND e.zone IS NOT DISTINCT FROM s.zone
"""

SNAPSHOT_TABLE_QUERY_SQL = """
SELECT snapshot_id, time, ingested_at, value.serialNumber AS serial, value.zone.value.name AS zone,
       value.sGroup.value AS product_group, value.status.value AS status, value.itemcode.value AS itemcode,
       value.brand.value AS brand, value.department.value AS department, value.price.value AS price
FROM thing_snapshots
WHERE time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND time < TIMESTAMPTZ '2024-04-01 00:00:00+00'
      AND value.groupId = 3 AND value.status.value = 'Sold'
"""

UNITED_HISTORY_CONVERSION_SQL = f"""
WITH reads AS (
    SELECT serial, ts, sold, zone, product_group FROM ({EXPORT_READS})
    UNION ALL
    SELECT serial, timezone('UTC', ts), sold, zone, product_group FROM ({READS}) WHERE serial IS NOT NULL
), tags AS (
    SELECT serial, min(ts) AS first_ts, max(ts) AS last_ts, first(zone ORDER BY {_ORDER}) AS zone,
           last(product_group ORDER BY {_ORDER}) AS product_group, last(sold ORDER BY {_ORDER}) AS sold
    FROM reads GROUP BY serial
), present AS (
    SELECT CAST(d AS DATE) AS day, zone, product_group, count(*) AS n_present,
           count(*) FILTER (sold = 1 AND CAST(d AS DATE) = CAST(last_ts AS DATE)) AS n_sold
    FROM tags, generate_series(CAST(first_ts AS DATE), CAST(last_ts AS DATE), INTERVAL 1 DAY) g(d)
    GROUP BY ALL
)
SELECT {CALENDAR}, zone, product_group, CAST(n_sold AS DOUBLE) / n_present AS label FROM present WHERE n_sold > 0
"""
