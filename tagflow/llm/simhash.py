"""SimHash near-duplicates: fingerprints, linked by multi-index hashing.

A fingerprint is cut into two halves.  If two fingerprints differ in at most ``d`` bits,
one half differs in at most ``d // 2`` of them.  So every fingerprint enumerates the small
Hamming ball around each half, looks its members up in the table of halves, and compares
the complete fingerprints of what it finds.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.components import connected_components
from tagflow.sources.workspace import materialize

HASH_SEED = 42
HALF_BITS = 32

# For each byte value its eight bits spread over the eight bytes of a 64-bit number, so
# that 255 hashes can be added before a counter overflows.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text; zero when it has no word.

    A-Z are lower-cased, words are runs without ASCII white space, and every shingle of
    ``shingle_words`` words counts as often as it occurs.  A shorter text is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    spread = _SPREAD[np.frombuffer(digests, dtype=np.uint8)].reshape(-1, 8)
    sums = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)
    ones = sums.view(np.uint8).reshape(len(sums), 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spread)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp`` (signed 64-bit) of every row; a null or empty text has fingerprint 0."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col).cast("binary")).alias("fp"))


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fp``) within ``max_bits`` bits.

    Every fingerprint looks up all values within ``max_bits // 2`` bits of each of its
    halves.  A pair may be found by both halves and then appears twice.
    """
    radius = max_bits // 2
    masks = [sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(HALF_BITS), r)]
    low = F.lit((1 << HALF_BITS) - 1)
    halves = prints.select(
        "fp",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("fp", HALF_BITS).alias("key")),
                F.struct(F.lit(1).alias("half"), F.col("fp").bitwiseAND(low).alias("key")),
            )
        ),
    )
    ball = F.transform(F.array(*[F.lit(m) for m in masks]), lambda m: F.col("key").bitwiseXOR(m.cast("long")))
    probes = halves.select(F.col("fp").alias("a"), "half", F.explode(ball).alias("key"))
    found = probes.join(halves.withColumnRenamed("fp", "b"), ["half", "key"])
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return found.where((F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Rows link when their fingerprints differ in at most ``max_bits`` bits; ``component_id``
    is the smallest id reachable by links.  Equal fingerprints are compared once, whatever
    the number of rows that share them.  Rows without words share fingerprint zero and link
    like any others.  Rows with a null id stay and belong to their component; a component
    of such rows only has a null id.  Other columns of ``docs`` are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    owners = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("low")))
    groups = connected_components(close_pairs(owners.select("fp"), max_bits))
    placed = owners.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("component")
    )
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = placed.join(lowest, "component").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group, with all their columns.

    Of several rows with that same id one stays.  Rows with a null id stay: nothing names
    the one to keep.
    """
    groups = simhash_groups(docs.select("doc_id", "text"), shingle_words, max_bits)
    keep = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(keep, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))
