"""Whole-table jobs of the corpus operators: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import (
    infill,
    language,
    line_chunks,
    mixing,
    neighbours,
    packing,
    repeats,
    repetition,
    scoring,
    simhash,
    token_store,
    whitening,
    word_windows,
)
from tagflow.sources.tables import table
from tagflow.sources.workspace import checkpoint_root


def fold(id_col: str = "doc_id") -> Column:
    """One of five folds of the documents, by a checksum of the id's text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5, F.lit(-1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones outside fold 0."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trees = language.learn(docs.where(fold() != 0))
    return language.identify(docs.select("doc_id", "text", (fold() == 0).alias("held_out")), trees).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most three bits apart."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def curve_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece."""
    pieces = packing.pack(table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from every document."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")
    )
    return mixing.mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def documents_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages that other documents hold too cut out."""
    return line_chunks.drop_repeated_chunks(table(spark, data_dir, "documents")).select(
        "doc_id", "text", "lines_removed"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the rules."""
    return repetition.judge_repetition(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and list them from its files."""
    path = f"{checkpoint_root(spark)}/token_store/{uuid.uuid4().hex}"
    token_store.write_store(table(spark, data_dir, "documents"), path)
    return token_store.read_documents(spark, path)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    left = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from those outside fold 1."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = scoring.score_documents(docs, "coalesce(crc32(cast(doc_id as string)) % 5, -1) <> 1")
    return scored.select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every embedding, at a cosine of 0.98 or more."""
    return neighbours.near_duplicates(table(spark, data_dir, "embeddings"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in fill-in-the-middle order, with checksums of it and of the text restored from it."""
    moved = infill.rearrange(table(spark, data_dir, "documents").select("doc_id", "text"))
    output, form = F.col("infill.output"), F.col("infill.form")
    return moved.select(
        "doc_id",
        "infill.n",
        "infill.form",
        "infill.prefix_chars",
        "infill.middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(infill.restored_text(output, form), 256).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each."""
    vectors = whitening.usable(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    fitted = whitening.fit(vectors, components=32)
    whitened = whitening.whiten(vectors, fitted)
    shares = [float(v / fitted.total_variance) for v in fitted.variances]
    error = whitening.identity_error(whitened, len(shares))
    return whitened.select("vec_id", "whitening.deviation", F.posexplode("whitening.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the runs of 13 words that an earlier one holds."""
    left = word_windows.remove_repeated_windows(table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select(
        "doc_id", "windows.n_words", "windows.n_removed", F.sha2("windows.kept", 256).alias("kept_sha256")
    )
