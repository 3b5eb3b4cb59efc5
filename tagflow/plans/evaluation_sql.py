"""DuckDB statements that state what the split and evaluation jobs return."""

from tagflow.plans.snapshots_sql import PREPARED_ZONE_SALES

HOLDOUT_SPLIT_SQL = f"""
WITH p AS ({PREPARED_ZONE_SALES}), r AS (SELECT CAST(range AS INT) AS repeat FROM range(1, 6))
SELECT r.repeat, p.year, p.month, p.day_of_month, p.zone,
       ('0x' || substr(md5(CAST(r.repeat AS VARCHAR) || '|'
                           || strftime(make_date(p.year, p.month, p.day_of_month), '%Y-%m-%d') || '|'
                           || coalesce(p.zone, '')), 1, 8))::UBIGINT % 10 < 7 AS is_train
FROM p, r
"""


def _histogram(values: str) -> str:
    """Ten equal-width bins: a value lands in the highest bin whose lower edge it reaches, up to rounding."""
    return f"""
WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values}) WHERE x IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT CAST(range AS INT) AS bin FROM range(1, 11)),
e AS (SELECT bin, lo + (bin - 1) * ((hi - lo) / 10) AS lower, lo + bin * ((hi - lo) / 10) AS upper FROM b, r),
placed AS (SELECT (SELECT max(bin) FROM e WHERE v.x + (e.upper - e.lower) * 1e-9 >= e.lower) AS bin FROM v)
SELECT e.bin, e.lower, e.upper, CAST(count(placed.bin) AS BIGINT) AS n
FROM e LEFT JOIN placed ON placed.bin = e.bin
GROUP BY e.bin, e.lower, e.upper
"""


LABEL_HISTOGRAM_SQL = _histogram(f"SELECT label AS x FROM ({PREPARED_ZONE_SALES})")
