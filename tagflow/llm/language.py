"""Language identification by prediction by partial matching (PPM) over bytes.

For each language a context tree holds how often each byte followed its last zero, one and
two bytes.  A byte is coded in its longest known context; a byte not seen there pays the
context's escape probability and is coded in the next shorter one.  With frozen counts every
byte has a fixed code length, so the trees are laid out as one table and a text's exact code
length in every language is a sum of look-ups.  The shortest code names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Labelled documents learnt from per language; with fewer, all of them.  This bounds the
# model, which is fitted to a sample spread evenly over the documents.
SAMPLE_PER_LANGUAGE = 3_000

# Bytes scored at once, which bounds the memory that a very long text takes.
SLICE = 1 << 20

# Bytes of text whose triples are counted together.
COUNTED_TOGETHER = 4_000_000


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _triples(data: np.ndarray) -> np.ndarray:
    """Each byte with its two predecessors as one number; line breaks stand before the first."""
    padded = np.concatenate([np.array([10, 10], dtype=np.int32), data])
    return (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]


class ContextTrees:
    """Code lengths in bits of every byte after every two bytes, for each language."""

    def __init__(self, languages: list[str], counts: pd.DataFrame):
        """``counts`` has ``lang, triple, n``: how often a byte followed two others."""
        self.languages = languages
        triples = counts.triple.to_numpy().astype(np.int64)
        used = np.unique(np.concatenate([(triples >> shift) & 255 for shift in (16, 8, 0)]))
        # Bytes never seen share symbol 0.
        self._symbol = np.zeros(256, dtype=np.int32)
        self._symbol[used] = np.arange(1, len(used) + 1)
        self._size = size = len(used) + 1
        first, second = (self._symbol[(triples >> shift) & 255] for shift in (16, 8))
        seen_pairs = np.unique(first * size + second)
        # Only pairs that occur have a row of their own.  After any other pair, code lengths
        # depend on its second byte alone; the pairs that start with symbol 0 stand for them.
        self._row = np.tile(np.arange(size, dtype=np.int32), size)
        self._row[seen_pairs] = size + np.arange(len(seen_pairs))
        rows = np.concatenate([np.arange(size), seen_pairs])
        self._bits = np.empty((len(rows) * size, len(languages)), dtype=np.float32)
        for k, lang in enumerate(languages):
            own = (counts.lang == lang).to_numpy()
            seen = np.zeros((size, size, size))
            symbols = tuple(self._symbol[(triples[own] >> shift) & 255] for shift in (16, 8, 0))
            seen[symbols] = counts.n.to_numpy()[own]
            self._bits[:, k] = self._code_lengths(seen).reshape(-1, size)[rows].ravel()

    def _code_lengths(self, seen: np.ndarray) -> np.ndarray:
        chance = np.full(self._size, 1 / 256)
        for level in (seen.sum(axis=(0, 1)), seen.sum(axis=0), seen):
            symbols = (level > 0).sum(axis=-1, keepdims=True)
            total = level.sum(axis=-1, keepdims=True) + symbols
            escape = np.where(total > 0, symbols / np.maximum(total, 1), 1.0)
            chance = np.where(level > 0, level / np.maximum(total, 1), escape * chance)
        return -np.log2(chance)

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that the whole text takes in each language."""
        total = np.zeros(len(self.languages))
        data = self._symbol[np.frombuffer(b"\n\n" + text, dtype=np.uint8)]
        for at in range(0, len(text), SLICE):
            part = data[at : at + SLICE + 2]
            index = self._row[part[:-2] * self._size + part[1:-1]] * self._size + part[2:]
            total += self._bits[index].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language with the shortest code, and its share of the probability."""
        bits = self.code_lengths(text)
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def learn(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees | None:
    """Context trees from the rows of ``doc_id, text, lang`` with a text and a language.

    At most about ``sample_per_language`` documents of each language are read, chosen by a
    hash of id and text, so that copies are sampled like other rows.  Returns nothing if there is no such row.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    scale = 1_000_000
    share = F.create_map(
        *[F.lit(x) for lang, n in sizes.items() for x in (lang, -(-sample_per_language * scale // n))]
    )
    sample = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(scale)) < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Texts are counted in groups of bounded size, apart from a longer text.
            group = batch["text"].map(len).cumsum() // COUNTED_TOGETHER
            for (lang, _), texts in batch.groupby(["lang", group])["text"]:
                found = [_triples(np.frombuffer(t, dtype=np.uint8).astype(np.int32)) for t in texts if t]
                triple, n = np.unique(np.concatenate(found or [np.empty(0, np.int32)]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "triple": triple, "n": n})

    counted = sample.select("lang", F.col("text").cast("binary").alias("text")).mapInPandas(
        count, "lang string, triple int, n long"
    )
    counts = counted.groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas()
    return ContextTrees(sorted(sizes), counts) if len(counts) else None


def identify(docs: DataFrame, trees: ContextTrees | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) predicted from the whole text alone.

    A text that is null or holds no letter, and any text if ``trees`` is nothing, is
    ``und`` with score 0.  Columns of these two names are replaced; others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        found = [(UNDETERMINED, 0.0) if model is None or not t.is_valid else model.predict(t.as_py()) for t in texts]
        names, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    lettered = F.when(has_letter(F.col(text_col)), F.col(text_col).cast("binary"))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", predict(lettered)).select(*kept, "_found.lang_pred", "_found.score")
