"""DuckDB statements that state what the export jobs return, used to test them.

They run over views named like the input tables and are written independently of the
Spark plans: quote-aware splitting with a regular expression, first/last picks with
ordered ``first``/``last`` aggregates and day expansion with ``generate_series``.
"""

# Lines classified as header, read or reject, with typed fields.
CLASSIFIED_LINES = r"""
WITH headers AS (
    SELECT export_file, any_value(line) AS header
    FROM tag_exports WHERE line_no = 1 GROUP BY export_file
), split AS (
    SELECT t.export_file, t.line_no, t.line,
           coalesce(t.line = h.header, false) AS is_header,
           regexp_extract_all(',' || t.line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
    FROM tag_exports t LEFT JOIN headers h USING (export_file)
), vals AS (
    SELECT export_file, line_no, line, is_header, len(f) AS n_fields,
           [CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                 THEN nullif(replace(substring(x, 2, length(x) - 2), '""', '"'), '')
                 ELSE nullif(x, '') END
            FOR x IN f] AS v
    FROM split
), typed AS (
    SELECT *, v[1] AS serial, v[2] AS t_text,
           CASE WHEN regexp_full_match(v[2], '(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})(:(\d{2}))?')
                THEN try(make_timestamp(
                    CASE WHEN CAST(regexp_extract(v[2], '^\d+/\d+/(\d+)', 1) AS INT) >= 69
                         THEN 1900 ELSE 2000 END + CAST(regexp_extract(v[2], '^\d+/\d+/(\d+)', 1) AS INT),
                    CAST(regexp_extract(v[2], '^(\d+)/', 1) AS INT),
                    CAST(regexp_extract(v[2], '^\d+/(\d+)/', 1) AS INT),
                    CAST(regexp_extract(v[2], ' (\d+):', 1) AS INT),
                    CAST(regexp_extract(v[2], ' \d+:(\d+)', 1) AS INT),
                    CAST(coalesce(nullif(regexp_extract(v[2], ' \d+:\d+:(\d+)$', 1), ''), '0') AS INT)))
           END AS ts,
           CASE WHEN v[5] = 'Sold' THEN 1 ELSE 0 END AS sold,
           v[6] AS zone, v[8] AS product_group, v[12] AS brand, v[14] AS department
    FROM vals
)
SELECT *,
       CASE WHEN is_header THEN NULL
            WHEN n_fields < 14 THEN 'short'
            WHEN serial IS NULL THEN 'no_serial'
            WHEN ts IS NULL THEN 'bad_time' END AS reason,
       CASE WHEN is_header THEN 'header'
            WHEN n_fields < 14 OR serial IS NULL OR ts IS NULL THEN 'reject'
            ELSE 'read' END AS outcome
FROM typed
"""

READS = f"""
WITH classified AS ({CLASSIFIED_LINES})
SELECT export_file, line_no, serial, ts, CAST(sold AS INT) AS sold, zone, product_group, brand, department
FROM classified WHERE outcome = 'read'
"""

EXPORT_READS_SQL = READS

EXPORT_LINE_REJECTS_SQL = f"""
WITH classified AS ({CLASSIFIED_LINES})
SELECT export_file, line_no, line, reason FROM classified WHERE outcome = 'reject'
"""

EXPORT_REPEATED_LINES_SQL = f"""
WITH classified AS ({CLASSIFIED_LINES})
SELECT line, count(*) AS n_copies, count(DISTINCT export_file) AS n_files, min(export_file) AS first_file
FROM classified WHERE outcome <> 'header' AND line <> ''
GROUP BY line HAVING count(*) >= 2
"""

_ORDER = "ts, sold, zone NULLS FIRST, product_group NULLS FIRST, brand NULLS FIRST, department NULLS FIRST"

LIFECYCLES = f"""
WITH reads AS ({READS})
SELECT serial, min(ts) AS first_ts, max(ts) AS last_ts,
       first(zone ORDER BY {_ORDER}) AS zone,
       last(product_group ORDER BY {_ORDER}) AS product_group,
       last(brand ORDER BY {_ORDER}) AS brand,
       last(department ORDER BY {_ORDER}) AS department,
       count(*) AS n_reads,
       CAST(last(sold ORDER BY {_ORDER}) AS INT) AS sold
FROM reads GROUP BY serial
"""

TAG_LIFECYCLES_SQL = LIFECYCLES

SOLD_TAG_GROUPS_SQL = f"""
WITH lc AS ({LIFECYCLES})
SELECT serial, CAST(last_ts AS DATE) AS day, zone, product_group FROM lc WHERE sold = 1
"""

TAG_DAYS = f"""
WITH lc AS ({LIFECYCLES})
SELECT serial, CAST(d AS DATE) AS day, zone, product_group, sold
FROM lc, generate_series(CAST(first_ts AS DATE), CAST(last_ts AS DATE), INTERVAL 1 DAY) g(d)
"""

TAG_DAYS_SQL = TAG_DAYS

DAILY_PRESENCE = f"""
WITH td AS ({TAG_DAYS})
SELECT day, zone, product_group, count(*) AS n_present FROM td GROUP BY ALL
"""

DAILY_PRESENCE_SQL = DAILY_PRESENCE

DAILY_SOLD = f"""
WITH s AS ({SOLD_TAG_GROUPS_SQL})
SELECT day, zone, product_group, count(*) AS n_sold FROM s GROUP BY ALL
"""

DAILY_SOLD_SQL = DAILY_SOLD

CONVERSION_RATE = f"""
WITH s AS ({DAILY_SOLD}), p AS ({DAILY_PRESENCE})
SELECT s.day, s.zone, s.product_group, s.n_sold, p.n_present,
       CAST(s.n_sold AS DOUBLE) / p.n_present AS conversion_rate
FROM s JOIN p ON s.day = p.day AND s.zone IS NOT DISTINCT FROM p.zone
             AND s.product_group IS NOT DISTINCT FROM p.product_group
"""

CONVERSION_RATE_SQL = CONVERSION_RATE

CONVERSION_RATE_WITH_ZERO_SQL = f"""
WITH s AS ({DAILY_SOLD}), p AS ({DAILY_PRESENCE})
SELECT p.day, p.zone, p.product_group, coalesce(s.n_sold, 0) AS n_sold, p.n_present,
       CAST(coalesce(s.n_sold, 0) AS DOUBLE) / p.n_present AS conversion_rate
FROM p LEFT JOIN s ON s.day = p.day AND s.zone IS NOT DISTINCT FROM p.zone
                   AND s.product_group IS NOT DISTINCT FROM p.product_group
"""

CALENDAR = """CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month,
       CAST((day(day) - 1) // 7 + 1 AS INT) AS week_of_month, CAST(day(day) AS INT) AS day_of_month,
       CAST(isodow(day) - 1 AS INT) AS day_of_week"""

CONVERSION_FEATURES = f"""
WITH r AS ({CONVERSION_RATE})
SELECT {CALENDAR}, zone, product_group, conversion_rate AS label FROM r
"""

CONVERSION_FEATURES_SQL = CONVERSION_FEATURES
CONVERSION_FEATURE_EXTRACTION_SQL = CONVERSION_FEATURES
EXPORT_READS_INGEST_SQL = READS

FEATURE_PREVIEW_SQL = f"""
WITH f AS ({CONVERSION_FEATURES})
SELECT CAST(row_number() OVER (ORDER BY year, month, day_of_month, zone NULLS FIRST,
                                    product_group NULLS FIRST) AS INT) AS rank, *
FROM f ORDER BY rank LIMIT 20
"""

FEATURE_FILE_ROUNDTRIP_SQL = f"""
WITH f AS ({CONVERSION_FEATURES})
SELECT 'columnar' AS format, * FROM f UNION ALL SELECT 'csv' AS format, * FROM f
"""

EXPORT_STAGE_COUNTS_SQL = f"""
WITH c AS ({CLASSIFIED_LINES})
SELECT 'lines' AS stage, count(*) AS n FROM tag_exports
UNION ALL SELECT 'header_lines', count(*) FROM c WHERE outcome = 'header'
UNION ALL SELECT 'rejected', count(*) FROM c WHERE outcome = 'reject'
UNION ALL SELECT 'reads', count(*) FROM c WHERE outcome = 'read'
UNION ALL SELECT 'tags', count(*) FROM ({LIFECYCLES})
UNION ALL SELECT 'sold_tags', count(*) FROM ({SOLD_TAG_GROUPS_SQL})
UNION ALL SELECT 'tag_days', count(*) FROM ({TAG_DAYS})
UNION ALL SELECT 'presence', count(*) FROM ({DAILY_PRESENCE})
UNION ALL SELECT 'conversion', count(*) FROM ({CONVERSION_RATE})
"""

SEEN_AFTER_SALE_SQL = f"""
WITH reads AS ({READS}),
t AS (
    SELECT serial, max(CASE WHEN sold = 1 THEN ts END) AS sold_ts, max(ts) AS last_ts,
           first(zone ORDER BY {_ORDER}) AS zone,
           last(product_group ORDER BY {_ORDER}) AS product_group,
           last(sold ORDER BY {_ORDER}) AS last_sold
    FROM reads GROUP BY serial)
SELECT serial, sold_ts, last_ts,
       CAST(CAST(last_ts AS DATE) - CAST(sold_ts AS DATE) AS INT) AS days_after_sale, zone, product_group
FROM t WHERE sold_ts IS NOT NULL AND last_sold = 0
"""

_STEPS = f"""
SELECT serial, ts, zone,
       lead(ts) OVER tag AS next_ts, lead(zone) OVER tag AS next_zone,
       lead(serial) OVER tag IS NOT NULL AS has_next,
       last_value(sold) OVER (tag ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS tag_sold
FROM ({READS}) WINDOW tag AS (PARTITION BY serial ORDER BY {_ORDER})
"""

TAG_DWELL_BY_ZONE_SQL = f"""
SELECT serial, zone, CAST(sum(coalesce(date_diff('second', ts, next_ts), 0)) AS BIGINT) AS dwell_seconds,
       CAST(any_value(tag_sold) AS INT) AS sold
FROM ({_STEPS}) GROUP BY serial, zone
"""

ZONE_TRANSITION_COUNTS_SQL = f"""
SELECT CAST(next_ts AS DATE) AS day, zone AS from_zone, next_zone AS to_zone,
       count(*) AS n_moves, CAST(sum(tag_sold) AS BIGINT) AS n_sold_moves
FROM ({_STEPS}) WHERE has_next AND zone IS DISTINCT FROM next_zone GROUP BY ALL
"""

RETURNS_BY_ZONE_SQL = f"""
WITH c AS ({CLASSIFIED_LINES})
SELECT lc.zone, lc.product_group, count(*) AS n_returned
FROM ({LIFECYCLES}) lc
WHERE lc.serial IN (SELECT serial FROM c WHERE outcome = 'read' AND v[5] = 'Returned')
GROUP BY ALL
"""
