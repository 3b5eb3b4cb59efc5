"""Writing and reading feature tables as columnar files or CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONVERSION_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("week_of_month", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("zone", T.StringType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("label", T.DoubleType()),
    ]
)

SALES_FEATURE_SCHEMA = T.StructType(
    [f for f in CONVERSION_FEATURE_SCHEMA.fields if f.name != "product_group"]
)


def write_features(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False) -> None:
    """Write a feature table, replacing what is there.

    Files are written in parallel; ``single_file`` coalesces to one file for small
    tables that a person will open by hand.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        # Keep leading and trailing spaces of text fields (the writer trims them by
        # default); doubles are written with round-trip precision.
        (
            writer.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        writer.format(fmt).save(path)


def read_features(spark: SparkSession, path: str | list[str], schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a feature table, or several as one, with its declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return reader.format(fmt).load(path)


def export_text(df: DataFrame, path: str) -> None:
    """A CSV text copy with a header line, for people and spreadsheets."""
    write_features(df, path, fmt="csv")
