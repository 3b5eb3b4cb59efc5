"""Category vocabularies and one-hot encoding by active positions.

Every model field is categorical, calendar numbers included.  A vocabulary maps each
field's values (as text; null is a value of its own) to a position in the one-hot
vector: fields in their given order, values ascending within a field (numeric order for
calendar fields, code-point order for text, null first), and ``month`` always with its
twelve slots.  Rows are encoded as ``active``, the array of their positions, which is
all a one-hot linear model needs and stays small whatever the vocabulary size.

The vocabulary is computed by Spark (a distinct over all fields in one scan).  The positions of
calendar numbers are looked up in a short table indexed by the number; rows meet those of text
fields in one join per field, and Spark broadcasts a field's terms while they are small.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONVERSION_FIELDS = ["year", "month", "week_of_month", "day_of_month", "day_of_week", "zone", "product_group"]
SALES_FIELDS = ["year", "month", "week_of_month", "day_of_month", "day_of_week", "zone"]
NUMERIC_FIELDS = {"year", "month", "week_of_month", "day_of_month", "day_of_week"}
FIXED_DOMAINS = {"month": [str(m) for m in range(1, 13)]}

# Numbers spread wider than this are looked up by a join like text.
LONGEST_TABLE = 10_000

# Stands between a field's name and its value in a lookup key.
SEPARATOR = "\u0000"

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("idx", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]
)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def ranked_values(df: DataFrame, fields: list[str], fixed: dict[str, list[str]] | None = None) -> DataFrame:
    """Distinct values of each field with their rank ``idx`` inside the field.

    One scan of ``df`` (all fields unpivoted together), a distinct, and a window per field
    over the distinct values only.
    """
    fixed = FIXED_DOMAINS if fixed is None else fixed
    spark = df.sparkSession
    learned = [f for f in fields if f not in fixed]
    parts = []
    if learned:
        stacked = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(f).alias("field"), _as_text(F.col(f)).alias("value"))
                        for f in learned
                    ]
                )
            ).alias("kv")
        ).select("kv.field", "kv.value")
        parts.append(stacked.distinct())
    fixed_rows = [(f, v) for f in fields if f in fixed for v in fixed[f]]
    if fixed_rows:
        parts.append(spark.createDataFrame(fixed_rows, "field string, value string"))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    numeric = F.col("field").isin(list(NUMERIC_FIELDS))
    sort_num = F.when(numeric, F.col("value").try_cast("long"))
    if fixed_rows:
        fixed_rank = F.create_map(
            *[x for f, vs in fixed.items() for i, v in enumerate(vs) for x in (F.lit(f + SEPARATOR + v), F.lit(i))]
        )
        sort_fixed = F.try_element_at(fixed_rank, F.concat(F.col("field"), F.lit(SEPARATOR), F.col("value")))
    else:
        sort_fixed = F.lit(None).cast("int")
    within = Window.partitionBy("field").orderBy(
        sort_fixed.asc_nulls_first(), sort_num.asc_nulls_first(), F.col("value").asc_nulls_first()
    )
    return values.select("field", "value", (F.row_number().over(within) - 1).cast("int").alias("idx"))


def _positions(rows: list[tuple[str, str | None, int]], fields: list[str]) -> list[tuple[str, str | None, int, int]]:
    sizes: dict[str, int] = {}
    for f, _, _ in rows:
        sizes[f] = sizes.get(f, 0) + 1
    offsets, total = {}, 0
    for f in fields:
        offsets[f] = total
        total += sizes.get(f, 0)
    return sorted(((f, v, i, i + offsets[f]) for f, v, i in rows), key=lambda e: e[3])


def fit_vocabulary_frame(
    df: DataFrame, fields: list[str], fixed: dict[str, list[str]] | None = None
) -> DataFrame:
    """Vocabulary as a DataFrame ``field, value, idx, pos``."""
    return fit_vocabulary(df, fields, fixed).frame(df.sparkSession)


@dataclass
class Vocabulary:
    """A fitted vocabulary held as driver values (its size is the number of categories)."""

    fields: list[str]
    entries: list[tuple[str, str | None, int, int]] = field(default_factory=list)

    @property
    def size(self) -> int:
        return len(self.entries)

    def values(self, name: str) -> list[str | None]:
        return [v for f, v, _, _ in sorted(self.entries, key=lambda e: e[3]) if f == name]

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.entries, VOCABULARY_SCHEMA)

    def terms_of(self, spark: SparkSession, name: str, value: str, pos: str) -> DataFrame:
        """The terms of one field: value text and position, under the given column names."""
        own = [(v, p) for f, v, _, p in self.entries if f == name]
        columns = [pa.array([v for v, _ in own], pa.string()), pa.array([p for _, p in own], pa.int32())]
        return spark.createDataFrame(pa.table(columns, names=[value, pos]))


def constant(values: list, kind: str) -> Column:
    """A constant array of type ``kind``, as one literal however long it is."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def fit_vocabulary(
    df: DataFrame, fields: list[str], fixed: dict[str, list[str]] | None = None
) -> Vocabulary:
    """Fit a vocabulary over ``df`` for ``fields`` (month fixed to 12 slots by default).

    The ranked values are computed by Spark and collected in one job; a model holds one
    weight for each of them.
    """
    rows = ranked_values(df, fields, fixed).collect()
    return Vocabulary(fields, _positions([(r["field"], r["value"], int(r["idx"])) for r in rows], fields))


def one_hot(df: DataFrame, vocab: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """Add ``active`` to the rows: their positions, one per field in field order.

    No level is dropped; an unknown value has a null position.  ``keep`` selects the columns
    carried.
    """
    cols = keep if keep is not None else df.columns
    found, positions = df, []
    for i, f in enumerate(vocab.fields):
        position = _number_position(df, vocab, f)
        if position is None:
            terms = vocab.terms_of(df.sparkSession, f, f"_value{i}", f"_pos{i}")
            found = found.join(terms, _as_text(F.col(f)).eqNullSafe(F.col(f"_value{i}")), "left")
            position = F.col(f"_pos{i}")
        positions.append(position)
    return found.select(*cols, F.array(*positions).alias("active"))


def _number_position(df: DataFrame, vocab: Vocabulary, name: str) -> Column | None:
    """The position of a calendar number, from a table indexed by it; nothing for other fields."""
    if name not in NUMERIC_FIELDS or not isinstance(df.schema[name].dataType, T.IntegralType):
        return None
    known = {None if v is None else int(v): pos for f, v, _, pos in vocab.entries if f == name}
    missing = F.lit(known.pop(None, None)).cast("int")
    if not known or max(known) - min(known) > LONGEST_TABLE:
        return None
    low = min(known)
    table = constant([known.get(n) for n in range(low, max(known) + 1)], "array<int>")
    at = F.col(name) - low
    return F.when(F.col(name).isNull(), missing).when(at >= 0, F.get(table, at.cast("int")))


def decode_one_hot(df: DataFrame, vocab: Vocabulary, active: str = "active") -> DataFrame:
    """Map each active position back to its field value; calendar values become ints again."""
    values = constant([v for _, v, _, _ in sorted(vocab.entries, key=lambda e: e[3])], "array<string>")
    out = []
    for i, f in enumerate(vocab.fields):
        v = F.element_at(values, F.get(F.col(active), i) + 1)
        out.append((v.cast("int") if f in NUMERIC_FIELDS else v).alias(f))
    return df.select(*out, *[c for c in df.columns if c not in vocab.fields and c != active])
