"""Packing documents into training sequences along a space-filling curve.

Every document gets a vector of hashed subword counts, projected to a few dimensions.  Its
place on the Hilbert curve through that space is its sort key, so documents with like
contents lie near each other.  They are joined in that order and cut into sequences of equal
length, so a sequence holds neighbours and nothing is padded: what is left at the end of a
partition becomes sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.subwords import encoder, tokenizer_json
from tagflow.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1

HASHED = 512
DIMENSIONS = 3
CURVE_BITS = 16
# Documents whose subword counts are held together.
COUNTED_TOGETHER = 1_000

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)

# Sequence numbers start anew in every partition, so far apart.
_PARTITION_STEP = 1 << 40


def hilbert_key(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells, one row of coordinates below ``2**bits`` each.

    From the highest bit down, every level reflects and swaps the axes as the curve's
    orientation in that cell asks; the Gray code of what is left, read across the axes, is
    the position.
    """
    axes = [cells[:, k].astype(np.int64) for k in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    parity = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        parity ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ parity) >> level) & 1)
    return key


def curve_keys(counts: np.ndarray) -> np.ndarray:
    """Curve positions of documents given as rows of hashed subword counts."""
    directions = np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS))
    directions -= directions.mean(axis=0)
    weights = np.sqrt(counts)
    lengths = np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1)
    flat = (weights / lengths) @ directions
    spread = np.array([NormalDist().cdf(x) for x in np.clip(flat, -6, 6).ravel()]).reshape(flat.shape)
    return hilbert_key(np.minimum(spread * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1).astype(np.int64))


def tokenized(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """``doc_id, ids, curve`` of each row of ``doc_id, text``: ids end with ``end_id``.

    ``ids`` are little-endian unsigned integers, of 16 bits if the vocabulary allows it.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = encoder(definition.value)
        narrow = id_type(subwords.vocab_size)
        for batch in batches:
            coded = subwords.encode_all(batch["text"])
            for at in range(0, len(batch), COUNTED_TOGETHER):
                doc_ids = batch["doc_id"].iloc[at : at + COUNTED_TOGETHER]
                ids, counts = [], np.zeros((len(doc_ids), HASHED))
                for row, own in enumerate(islice(coded, len(doc_ids))):
                    counts[row] = np.bincount(own % HASHED, minlength=HASHED)
                    ids.append(np.append(own, end_id).astype(narrow).tobytes())
                yield pd.DataFrame({"doc_id": doc_ids, "ids": ids, "curve": curve_keys(counts), "wide": narrow == "<u4"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        encode, "doc_id long, ids binary, curve long, wide boolean"
    )


def id_type(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 1 << 16 else "<u4"


def _lengths(total: int, capacity: int, last: bool) -> Iterator[int]:
    """Lengths of the sequences that ``total`` tokens fill; a rest only if they are the last."""
    yield from [capacity] * (total // capacity)
    if last:
        rest = total % capacity
        yield from (1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1)


def _fill(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Cut the documents of a partition, in their order, into sequences."""
    sequence = TaskContext.get().partitionId() * _PARTITION_STEP
    waiting: list[list] = []  # [doc_id, start, ids, doc_tokens] not yet in a sequence

    def cut(last: bool) -> pd.DataFrame:
        nonlocal sequence, waiting
        rows, queue, at = [], iter(waiting), None
        for length in _lengths(sum(len(x[2]) for x in waiting), capacity, last):
            offset = 0
            while offset < length:
                at = at or next(queue)
                take = at[2][: length - offset]
                rows.append((at[0], at[1], len(take), take.astype("<u4").tobytes(), at[3], sequence, offset))
                offset += len(take)
                rest = at[2][len(take) :]
                at = [at[0], at[1] + len(take), rest, at[3]] if len(rest) else None
            sequence += 1
        waiting = ([at] if at else []) + list(queue)
        out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        return out.astype({"doc_id": "Int64"})

    for batch in batches:
        for doc_id, ids, wide in zip(batch["doc_id"], batch["ids"], batch["wide"]):
            own = np.frombuffer(ids, dtype="<u4" if wide else "<u2")
            waiting.append([None if pd.isna(doc_id) else int(doc_id), 0, own, len(own)])
        yield cut(last=False)
    yield cut(last=True)


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack the rows of ``doc_id, text`` into sequences of ``capacity`` tokens, a power of two.

    Returns one row per piece of a document: ``doc_id``, ``start`` and ``length`` of the
    piece in the document's tokens, its ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` in all, ``sequence_id`` and the ``offset`` there.  A null text counts as
    empty and still takes its end id.  Rows may repeat ids or have none: each is packed.
    Other columns are ignored.
    """
    coded = materialize(tokenized(docs, tokenizer_path, end_id))
    # The second key spreads equal documents, which share a place on the curve.
    along = coded.withColumn("tie", F.xxhash64("doc_id")).repartitionByRange("curve", "tie")
    return (
        along.sortWithinPartitions("curve", "tie")
        .select("doc_id", "ids", "wide")
        .mapInPandas(lambda batches: _fill(batches, capacity), PIECES)
    )
