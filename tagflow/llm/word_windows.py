"""Removal of word sequences that an earlier document holds, found by super-k-mers.

A window is a fixed number of consecutive words.  Its minimiser is the smallest hash among its
short word groups, and neighbouring windows mostly share it.  Such windows travel together, as
one packed string, to the bucket of their minimiser; equal windows meet there, because their
minimisers are equal.  In each bucket the windows are sorted, so equal ones lie side by side and
the smallest document id among them is found by comparing the words themselves.

Most text is unique, and a window whose minimiser occurs in one document cannot be repeated in
another.  So minimisers are counted first, and only windows with a shared one travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WINDOW = 13
# Words in each hashed group of a window.
GROUP = 4
# Most windows packed into one string; only monotonous text has more with one minimiser.
PACKED_TOGETHER = 64
# Bytes of a text split into words together, and of packed strings remembered in a task.
SLICE = 1 << 20
REMEMBERED = 1 << 23

LAST_ID = (1 << 63) - 1
_SPACE = b" \t\n\v\f\r"
_TURN = np.uint64(0x9E3779B97F4A7C15)

RESULT = "n_words long, n_removed long, removed array<struct<start: long, stop: long>>, kept string"


def word_slices(text: bytes, overlap: int, size: int | None = None) -> Iterator[tuple[int, list[bytes]]]:
    """The text's words in slices with the number of each one's first word.

    Every slice but the first repeats the last ``overlap`` words of the one before it.
    """
    size = size or SLICE
    at, first, words = 0, 0, []
    while at < len(text):
        end = at + size
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        carried = words[len(words) - overlap :] if overlap and len(words) > overlap else words if overlap else []
        first += len(words) - len(carried)
        words = carried + text[at:end].split()
        yield first, words
        at = end


def super_kmers(words: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: first window, number of windows, minimiser."""
    n = len(words) - window + 1
    if n < 1:
        return (np.empty(0, dtype=np.int64),) * 3
    group = min(GROUP, window)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    groups = hashes[: len(hashes) - group + 1].copy()
    for k in range(1, group):
        groups = (groups ^ (groups >> np.uint64(29))) * _TURN + hashes[k : len(hashes) - group + 1 + k]
    groups = (groups ^ (groups >> np.uint64(32))) * _TURN
    least, reach = groups, 1
    while reach < window - group + 1:
        step = min(reach, window - group + 1 - reach)
        least, reach = np.minimum(least[: len(least) - step], least[step:]), reach + step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, n))
    if counts.max() > PACKED_TOGETHER:
        pieces = -(-counts // PACKED_TOGETHER)
        inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + inner * PACKED_TOGETHER
        counts = np.diff(np.append(starts, n))
    return starts, counts, least[starts].view(np.int64)


def _minimisers(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Rows ``minimiser, part, key`` of every document.

    A minimiser that several documents of a batch hold is known to be shared.  Those rows form
    a part of their own, and a single row without a key tells the other batches, so a very
    common passage does not bring all its documents together.
    """
    for batch in batches:
        found, keys = [], []
        for text, key in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            own = [super_kmers(words, window)[2] for _, words in word_slices(text.as_py() or b"", window - 1)]
            if own:
                found.append(np.unique(np.concatenate(own)))
                keys.append(np.full(len(found[-1]), key))
        if not found:
            continue
        minimiser, key = np.concatenate(found), np.concatenate(keys)
        values, at, counts = np.unique(minimiser, return_inverse=True, return_counts=True)
        several = counts > 1
        # Part 0 is for single rows; the others are named after their batch's first key.
        part = np.where(several[at], (int(key[0]) & 0x7FFFFFFF) | 1, 0)
        told = int(several.sum())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([minimiser, values[several]])),
                pa.array(np.concatenate([part, np.zeros(told, dtype=np.int64)]), pa.int32()),
                pa.concat_arrays([pa.array(key), pa.nulls(told, pa.int64())]),
            ],
            names=["minimiser", "part", "key"],
        )


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


_PACKED = "bucket long, id long, key long, first long, last long, packed binary"


def _pack(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Packed strings of the windows with a shared minimiser, addressed to its bucket.

    A string that a smaller document of the batch holds too is settled here: its windows go on
    as a range of repeats, without words.
    """
    for batch in batches:
        rows: list[tuple] = []
        seen: dict[bytes, int] = {}
        size = 0
        ids, keys = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        for i in sorted(range(batch.num_rows), key=ids.__getitem__):
            shared = batch.column(3)[i].values.to_numpy()
            settled = []
            for offset, words in word_slices(batch.column(0)[i].as_py(), window - 1):
                starts, counts, minimisers = super_kmers(words, window)
                chosen = np.isin(minimisers, shared)
                chosen = zip(*(x[chosen].tolist() for x in (starts, counts, minimisers)), strict=True)
                for start, count, minimiser in chosen:
                    packed = b" ".join(words[start : start + count + window - 1])
                    first = offset + start
                    if seen.setdefault(packed, ids[i]) < ids[i]:
                        settled.append((first, first + count))
                    else:
                        rows.append((minimiser, ids[i], keys[i], first, first + count, packed))
                        size += len(packed)
            rows += [(keys[i], ids[i], keys[i], first, last, None) for first, last in _merged(settled)]
            if size > REMEMBERED:
                yield _as_batch(rows)
                rows, seen, size = [], {}, 0
        if rows:
            yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    arrays = [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", "id", "key", "first", "last", "packed"])


def _unpack(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """One row per window with its words; settled ranges pass through."""
    for batch in batches:
        packed = batch.column(5).to_pylist()
        times, windows = np.ones(len(packed), dtype=np.int64), []
        for row, text in enumerate(packed):
            if text is None:
                windows.append(None)
                continue
            words = text.split(b" ")
            times[row] = len(words) - window + 1
            windows += [b" ".join(words[k : k + window]) for k in range(times[row])]
        row = np.repeat(np.arange(len(packed)), times)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        open_ = np.array([text is not None for text in packed], dtype=bool)[row]
        first = batch.column(3).to_numpy()[row] + inner
        last = np.where(open_, first + 1, batch.column(4).to_numpy()[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(windows, pa.binary()), batch.column(1).take(pa.array(row)), batch.column(2).take(pa.array(row))]
            + [pa.array(first), pa.array(last)],
            names=["words", "id", "key", "first", "last"],
        )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows sorted by words and id, those whose words a smaller id holds."""
    words, smallest = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        own, ids = batch.column(0), batch.column(1).to_numpy()
        same = np.zeros(len(own), dtype=bool)
        same[1:] = pc.fill_null(pc.equal(own[1:], own[:-1]), False).to_numpy(zero_copy_only=False)
        same[0] = words is not None and own[0].as_py() == words
        begins = np.where(same, -1, np.arange(len(own)))
        begins = np.maximum.accumulate(begins)
        least = np.where(begins < 0, smallest, ids[begins])
        repeated = (ids > least) | own.is_null().to_numpy(zero_copy_only=False)
        words, smallest = own[-1].as_py(), int(least[-1])
        yield pa.RecordBatch.from_arrays(
            [c.filter(pa.array(repeated)) for c in batch.columns[1:]], names=["id", "key", "first", "last"]
        )


def _join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join ranges that touch, from ranges sorted by document and place."""
    for batch in batches:
        if not batch.num_rows:
            continue
        id_, key, first, last = (c.to_numpy() for c in batch.columns)
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (id_[1:] != id_[:-1]) | (first[1:] > last[:-1])
        at = np.flatnonzero(new)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (id_[at], key[at], first[at], np.maximum.reduceat(last, at))],
            names=["id", "key", "first", "last"],
        )


def _cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Words, words inside the ranges, and the other words joined by one space."""
    n, kept, at = 0, [], 0
    for first, words in word_slices(text, 0):
        n, left = first + len(words), first
        while at < len(ranges) and ranges[at][0] < n:
            kept += words[left - first : max(ranges[at][0] - first, 0)]
            left = min(ranges[at][1], n)
            if ranges[at][1] > n:
                break
            at += 1
        kept += words[left - first :]
    return n, sum(stop - start for start, stop in ranges), b" ".join(kept)


def remove_repeated_windows(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with a struct column ``windows``: its text without repeated word sequences.

    A word goes if it lies in ``window`` consecutive words that a document with a smaller id
    holds too; this is judged on the texts as they came.  The fields are ``n_words``,
    ``n_removed``, ``removed`` (ranges of word numbers from 0) and ``kept``, the other words
    joined by one space.  A null text has no words.  Ids are whole numbers; a null id counts as
    larger than any other, and rows with equal ids never remove words from each other.  A
    column ``windows`` is replaced; others pass through.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col, "windows")]
    body = docs.select(
        F.col(id_col).alias("own"),
        F.col(text_col).alias("text"),
        F.xxhash64(id_col, text_col).alias("key"),
        *([F.struct(*others).alias("others")] if others else []),
    )
    own_id = F.coalesce(F.col("own").cast("long"), F.lit(LAST_ID)).alias("id")
    # Both joins with the texts ask for the same columns where they can, so one shuffle serves both.
    texts = body.select("own", "text", "key")

    minimisers = texts.select(F.col("text").cast("binary"), "key").mapInArrow(
        lambda batches: _minimisers(batches, window), "minimiser long, part int, key long"
    )
    holders = F.count(F.lit(1)).over(Window.partitionBy("minimiser", "part"))
    shared = (
        minimisers.withColumn("holders", holders)
        .where("holders > 1 and key is not null")
        .groupBy("key")
        .agg(F.collect_set("minimiser").alias("shared"))
    )
    travelling = texts.join(shared, "key").select(F.col("text").cast("binary"), own_id, "key", "shared")
    packed = travelling.mapInArrow(lambda batches: _pack(batches, window), _PACKED)
    windows = packed.repartition("bucket").mapInArrow(
        lambda batches: _unpack(batches, window), "words binary, id long, key long, first long, last long"
    )
    ranges = "id long, key long, first long, last long"
    repeats = windows.sortWithinPartitions("words", "id").mapInArrow(_repeats, ranges)
    removed = (
        repeats.sortWithinPartitions("key", "id", "first")
        .mapInArrow(_join_ranges, ranges)
        .groupBy("key")
        .agg(F.collect_set(F.struct("id", "first", "last")).alias("found"))
    )

    @F.arrow_udf(RESULT)
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for own, ranges in zip(texts, found.to_pylist(), strict=True):
            spans = _merged([(r["first"], r["last"] + window - 1) for r in ranges or []])
            n, gone, kept = _cut(own.as_py() or b"", spans)
            rows.append({"n_words": n, "n_removed": gone, "removed": [{"start": a, "stop": b} for a, b in spans], "kept": kept})
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        kind = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.string())]
        return pa.array(rows, pa.struct(kind))

    found = body.join(removed, "key", "left").withColumn("id", own_id)
    windows = cut(F.col("text").cast("binary"), F.filter("found", lambda r: r["id"] == F.col("id")))
    back = {id_col: F.col("own"), text_col: F.col("text")} | {c: F.col("others")[c] for c in others}
    return found.select(*[back[c].alias(c) for c in docs.columns if c in back], windows.alias("windows"))
