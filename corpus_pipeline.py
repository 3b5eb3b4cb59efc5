"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import jobs, language, line_chunks, mixing, packing, passengers, simhash
from tagflow.sources.tables import table
from tagflow.sources.workspace import checkpoint_root


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language can be told; those without a letter go."""
    trees = language.learn(docs.where(jobs.fold() != 0))
    found = language.identify(passengers.pack(docs, "text"), trees)
    return passengers.unpack(found.where(F.col("lang_pred") != language.UNDETERMINED), docs.columns, "text")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds; documents left without a word go."""
    used = ("doc_id", "text", "n_chars")
    cut = line_chunks.drop_repeated_chunks(passengers.pack(docs, *used))
    touched = F.col("lines_removed") > 0
    kept = cut.where(~touched | F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "n_chars", F.when(touched, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    )
    return passengers.unpack(kept, docs.columns, *used)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of the words."""
    used = ("doc_id", "source", "text")
    sized = passengers.pack(docs, *used).withColumn("size", mixing.word_count(F.col("text")))
    mixed = mixing.mix(sized).where("copies > 0")
    return passengers.unpack(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns, *used)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, like ones next to each other."""
    return packing.pack(docs)


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each stage's result is written and read again."""
    root = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
