"""Results delivered as text: one file per key, in a given order, for people without Spark.

The files are plain comma-separated text in UTF-8.  Text values are always quoted, with quotes
inside doubled, and a null is an empty field; so null and empty text stay apart, and commas,
line breaks and outer spaces survive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(field: T.StructField) -> Column:
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, T.StringType):
        text = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(text, F.lit(""))


def write_texts(df: DataFrame, schema: str, path: str, by: str, order: str) -> None:
    """Write the columns of ``schema`` to one text file for each value of ``by``.

    The rows of a file follow ``order``.  The file lies in the folder ``{by}={value}``.
    """
    line = F.concat_ws(",", *[_field(f) for f in T._parse_datatype_string(schema).fields])
    lines = df.select(by, order, line.alias("value")).repartition(by).sortWithinPartitions(by, order)
    lines.select(by, "value").write.partitionBy(by).text(path)


def read_texts(spark: SparkSession, schema: str, path: str, by: str, order: str) -> DataFrame:
    """Read the files of ``write_texts``: ``by``, ``order`` (each line's place from 1) and ``schema``."""
    names = T._parse_datatype_string(schema).names
    texts = (
        spark.read.schema(f"{schema}, {by} long")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        # Stands for an empty field; no text in a file can equal a name made up just now.
        .option("nullValue", uuid.uuid4().hex)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    # A file is read by one task from top to bottom, so these numbers rise along it.
    place = F.row_number().over(Window.partitionBy(by).orderBy("_at")).cast("long")
    return texts.withColumn("_at", F.monotonically_increasing_id()).select(by, place.alias(order), *names)
