"""DuckDB statements that state what the forecast jobs return."""

from tagflow.plans.exports_sql import CALENDAR

_YY = "CAST(split_part({t}, '/', 3) AS INT)"


def _req_date(t: str) -> str:
    yy = _YY.format(t=t)
    return f"""CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}')
        THEN CAST(try(make_timestamp(CASE WHEN {yy} >= 69 THEN 1900 ELSE 2000 END + {yy},
                                     CAST(split_part({t}, '/', 2) AS INT),
                                     CAST(split_part({t}, '/', 1) AS INT), 0, 0, 0)) AS DATE) END"""


BOUNDS = f"""
SELECT request_id, model_id, kind, zone, product_group,
       CASE WHEN kind = 'range' THEN {_req_date('start_text')}
            ELSE CAST(try(make_timestamp(year, month, day_of_month, 0, 0, 0)) AS DATE) END AS s,
       CASE WHEN kind = 'range' THEN {_req_date('end_text')}
            ELSE CAST(try(make_timestamp(year, month, day_of_month, 0, 0, 0)) AS DATE) END AS e
FROM forecast_requests
"""

REQUEST_DATES = f"""
SELECT request_id, CAST(d AS DATE) AS day
FROM ({BOUNDS}) b, generate_series(b.s, b.e, INTERVAL 1 DAY) g(d)
WHERE b.s IS NOT NULL AND b.e IS NOT NULL AND b.s <= b.e
"""
REQUEST_DATES_SQL = REQUEST_DATES

DOMAINS = """
WITH r AS (SELECT r.*, m.kind AS mkind FROM forecast_requests r JOIN forecast_models m USING (model_id)),
asked AS (
    SELECT request_id, model_id, 'zone' AS field, zone AS v FROM r
    UNION ALL SELECT request_id, model_id, 'product_group', product_group FROM r WHERE mkind = 'conversion'),
vals AS (SELECT DISTINCT model_id, field, value FROM model_terms)
SELECT a.request_id, a.field, vals.value FROM asked a JOIN vals ON a.model_id = vals.model_id AND a.field = vals.field
WHERE a.v = 'all'
UNION ALL SELECT request_id, field, v FROM asked WHERE v <> 'all'
"""
FORECAST_DOMAINS_SQL = DOMAINS

GRID = f"""
WITH d AS ({REQUEST_DATES}), dom AS ({DOMAINS}),
k AS (SELECT request_id, m.kind FROM forecast_requests JOIN forecast_models m USING (model_id)),
z AS (SELECT request_id, value AS zone FROM dom WHERE field = 'zone'),
g AS (SELECT request_id, value AS product_group FROM dom WHERE field = 'product_group'
      UNION ALL SELECT request_id, NULL FROM k WHERE kind <> 'conversion')
SELECT d.request_id,
       row_number() OVER (PARTITION BY d.request_id ORDER BY g.product_group NULLS FIRST, z.zone NULLS FIRST, d.day) AS seq,
       d.day, z.zone, g.product_group
FROM d JOIN z USING (request_id) JOIN g USING (request_id)
"""
FORECAST_GRID_SQL = GRID


def _scored(kind: str) -> str:
    return f"""
WITH grid AS ({GRID}),
req AS (SELECT * FROM forecast_requests WHERE kind = '{kind}'),
cal AS (SELECT grid.*, r.model_id, {CALENDAR} FROM grid JOIN req r USING (request_id)),
terms AS (SELECT DISTINCT * FROM model_terms),
t AS (
    SELECT c.*, m.kind AS mkind, m.intercept, m.unseen, m.label_transform, m.label_mean, m.label_std,
           (SELECT sum(weight) FROM terms w WHERE w.model_id = c.model_id AND (
                (w.field = 'year' AND w.value = CAST(c.year AS VARCHAR)) OR
                (w.field = 'month' AND w.value = CAST(c.month AS VARCHAR)) OR
                (w.field = 'week_of_month' AND w.value = CAST(c.week_of_month AS VARCHAR)) OR
                (w.field = 'day_of_month' AND w.value = CAST(c.day_of_month AS VARCHAR)) OR
                (w.field = 'day_of_week' AND w.value = CAST(c.day_of_week AS VARCHAR)) OR
                (w.field = 'zone' AND w.value IS NOT DISTINCT FROM c.zone) OR
                (m.kind = 'conversion' AND w.field = 'product_group' AND w.value IS NOT DISTINCT FROM c.product_group)))
           AS wsum,
           (SELECT count(*) FROM terms w WHERE w.model_id = c.model_id AND (
                (w.field = 'year' AND w.value = CAST(c.year AS VARCHAR)) OR
                (w.field = 'month' AND w.value = CAST(c.month AS VARCHAR)) OR
                (w.field = 'week_of_month' AND w.value = CAST(c.week_of_month AS VARCHAR)) OR
                (w.field = 'day_of_month' AND w.value = CAST(c.day_of_month AS VARCHAR)) OR
                (w.field = 'day_of_week' AND w.value = CAST(c.day_of_week AS VARCHAR)) OR
                (w.field = 'zone' AND w.value IS NOT DISTINCT FROM c.zone) OR
                (m.kind = 'conversion' AND w.field = 'product_group' AND w.value IS NOT DISTINCT FROM c.product_group)))
           AS n_matched
    FROM cal c JOIN forecast_models m USING (model_id)),
bad AS (SELECT DISTINCT request_id FROM t
        WHERE unseen = 'error' AND n_matched < CASE WHEN mkind = 'conversion' THEN 7 ELSE 6 END)
SELECT request_id, day, zone, product_group, year, month, week_of_month, day_of_month, day_of_week,
       intercept + coalesce(wsum, 0) AS score,
       CASE label_transform WHEN 'zscore' THEN (intercept + coalesce(wsum, 0)) * label_std + label_mean
                            WHEN 'log10' THEN pow(10, intercept + coalesce(wsum, 0))
                            ELSE intercept + coalesce(wsum, 0) END AS prediction
FROM t WHERE request_id NOT IN (SELECT request_id FROM bad)
"""


SAVED_MODEL_RANGE_FORECAST_SQL = _scored("range")
SAVED_MODEL_DAY_FORECAST_SQL = _scored("day")

# The texts list each request's forecasts by group, zone and day.
FORECAST_TEXT_EXPORT_SQL = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY product_group NULLS FIRST, zone NULLS FIRST, day) AS seq,
       year, month, week_of_month, day_of_month, day_of_week, zone, product_group, prediction
FROM (({_scored("range")}) UNION ALL ({_scored("day")}))
"""
