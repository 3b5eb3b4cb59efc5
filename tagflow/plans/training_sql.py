"""DuckDB statements that state what the vocabulary and encoding jobs return."""

from tagflow.plans.exports_sql import CONVERSION_FEATURES
from tagflow.plans.snapshots_sql import PREPARED_ZONE_SALES

_CALENDAR = ["year", "month", "week_of_month", "day_of_month", "day_of_week"]


def _vocabulary(features: str, fields: list[str]) -> str:
    parts = []
    for i, f in enumerate(fields):
        if f == "month":
            parts.append(f"SELECT 'month' AS field, CAST(m AS VARCHAR) AS value, {i} AS fno FROM range(1, 13) t(m)")
        else:
            parts.append(f"SELECT '{f}' AS field, CAST({f} AS VARCHAR) AS value, {i} AS fno FROM f")
    union = "\nUNION\n".join(parts)
    return f"""
WITH f AS ({features}),
vals AS ({union}),
ranked AS (
    SELECT field, value, fno,
           CAST(row_number() OVER (PARTITION BY field ORDER BY
               CASE WHEN fno < 5 THEN CAST(value AS BIGINT) END NULLS FIRST, value NULLS FIRST) - 1 AS INT) AS idx
    FROM vals)
SELECT field, value, idx,
       CAST(idx + coalesce((SELECT count(*) FROM vals v WHERE v.fno < ranked.fno), 0) AS INT) AS pos
FROM ranked
"""


CONVERSION_FIELDS = _CALENDAR + ["zone", "product_group"]
SALES_FIELDS = _CALENDAR + ["zone"]

CONVERSION_VOCABULARY = _vocabulary(CONVERSION_FEATURES, CONVERSION_FIELDS)
CONVERSION_VOCABULARY_SQL = CONVERSION_VOCABULARY
SALES_VOCABULARY_SQL = _vocabulary(PREPARED_ZONE_SALES, SALES_FIELDS)


def _one_hot(features: str, vocabulary: str, fields: list[str], carry: list[str]) -> str:
    joins = "\n".join(
        f"JOIN voc v{i} ON v{i}.field = '{f}' AND v{i}.value IS NOT DISTINCT FROM CAST(f.{f} AS VARCHAR)"
        for i, f in enumerate(fields)
    )
    active = ", ".join(f"v{i}.pos" for i in range(len(fields)))
    cols = ", ".join(f"f.{c}" for c in carry)
    return f"""
WITH f AS ({features}), voc AS ({vocabulary})
SELECT {cols}, [{active}] AS active FROM f
{joins}
"""


CONVERSION_ONE_HOT_SQL = _one_hot(
    CONVERSION_FEATURES, CONVERSION_VOCABULARY, CONVERSION_FIELDS, CONVERSION_FIELDS + ["label"]
)
ONE_HOT_DECODE_SQL = CONVERSION_FEATURES
