"""Removal of long repeated byte strings by distributed prefix doubling.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts somewhere else.
Prefix doubling names the strings of one length at every position, and gets the names for
twice the length from pairs of names that lie one length apart.  Positions whose name is
unique drop out, so fewer remain with every length, until the threshold.

Naming every position of a large corpus would shuffle many times its size.  Two things avoid
that.  Names are hashes of pairs, so each task computes them alone.  And only sampled
positions are ranked across documents: a window of ``LENGTH`` bytes is represented by the
smallest name of a shorter length in it, which is the same wherever the window stands.
Neighbouring windows mostly share it and form one run.  Spark groups the runs by that name:

* a run whose name is unique holds no repeat and drops out;
* a run whose whole stretch of bytes is found again is repeated throughout;
* the others, at the edges of repeats, are looked at again with the next longer names; at the
  full length every window is its own representative, so nothing is left open.

Strings count as equal if two independent hashes of 64 bits agree: the name, and a digest of
the stretch or, at the full length, a second name.  Every table of one length is removed once
the next length has been cut out of it, so the disk holds one length at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.sources.workspace import held, materialize

LENGTH = 400
# Lengths of the names that represent a window; each is a sum of few powers of two.
NAME_LENGTHS = (144, 336, 384, 400)

# Two independent namings of single bytes.
_BYTE_NAMES, _SECOND_NAMES = np.random.default_rng(3).integers(1, 1 << 63, (2, 256), dtype=np.uint64)

RUN = "id long, body long, start long, stop long, name long, stretch long, own_repeat boolean, copies long"


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of two adjoining strings together."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + right
    both ^= both >> np.uint64(32)
    both *= np.uint64(0xD6E8FEB86659FD93)
    both ^= both >> np.uint64(29)
    return both


def names(data: np.ndarray, length: int, byte_names: np.ndarray = _BYTE_NAMES) -> np.ndarray:
    """Names of the strings of ``length`` bytes at all positions, equal for equal strings."""
    doubled, size, found, covered = byte_names[data], 1, None, 0
    while True:
        if length & size:
            if found is None:
                found = doubled
            else:
                count = len(data) - covered - size + 1
                found = _pair(doubled[:count], found[size : size + count])
            covered += size
        if covered == length:
            return found
        doubled = _pair(doubled[:-size], doubled[size:])
        size *= 2


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, from minima over doubled widths."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def runs(data: bytes, length: int, name_length: int) -> dict[str, np.ndarray]:
    """Runs of windows with the same representative: ``start`` and ``stop``, the first and last
    window; its ``name``; ``stretch``, the name of all bytes they cover; and ``own_repeat``,
    whether the representative may occur there twice."""
    values = np.frombuffer(data, dtype=np.uint8)
    at = names(values, name_length)
    low = _smallest(at, length - name_length + 1)
    firsts = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    lasts = np.concatenate([firsts[1:] - 1, [len(low) - 1]])
    found = low[firsts]
    if name_length == length:
        stretches, twice = names(values, length, _SECOND_NAMES)[firsts], lasts > firsts
    else:
        digests = [xxhash.xxh3_64_digest(data[a:b]) for a, b in zip(firsts.tolist(), (lasts + length).tolist())]
        stretches = np.frombuffer(b"".join(digests), dtype="<i8")
        # Only names as small as some representative can be one.
        ranked = np.sort(at[at <= found.max()])
        twice = np.searchsorted(ranked, found, "right") - np.searchsorted(ranked, found, "left") > 1
    return {
        "start": firsts,
        "stop": lasts,
        "name": found.view(np.int64),
        "stretch": stretches.view(np.int64),
        "own_repeat": twice,
    }


def _find_runs(stretches: DataFrame, length: int, name_length: int) -> DataFrame:
    """Runs within ``id, body, start, copies, bytes``; ``start`` is where the bytes begin."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs(data, length, name_length) for data in batch["bytes"]]
            if not found:
                continue
            sizes = [len(x["start"]) for x in found]
            columns = {name: np.concatenate([x[name] for x in found]) for name in found[0]}
            shift = np.repeat(batch["start"].to_numpy(), sizes)
            yield pd.DataFrame(
                {
                    "id": batch["id"].astype("Int64").repeat(sizes).array,
                    "body": np.repeat(batch["body"].to_numpy(), sizes),
                    **columns,
                    "start": columns["start"] + shift,
                    "stop": columns["stop"] + shift,
                    "copies": np.repeat(batch["copies"].to_numpy(), sizes),
                }
            )

    return stretches.select("id", "body", "start", "copies", "bytes").mapInPandas(find, RUN)


def repeated_spans(texts: DataFrame, length: int = LENGTH, name_lengths: tuple[int, ...] = NAME_LENGTHS) -> DataFrame:
    """``id, body, start, stop``: stretches of bytes covered by repeated strings, overlaps included.

    ``texts`` has ``id, body, bytes``.  ``name_lengths`` grow up to ``length``.
    """
    spans = []
    stretches = texts.select("id", "body", F.lit(0).cast("long").alias("start"), F.lit(1).cast("long").alias("copies"), "bytes")
    upcoming = ExitStack()  # removes the stretches of the next length once that is done
    for name_length in name_lengths:
        with ExitStack() as level:
            level.enter_context(upcoming.pop_all())
            found = level.enter_context(held(_find_runs(stretches, length, name_length)))
            kinds = found.groupBy("name", "stretch").agg(
                F.sum("copies").alias("n"),
                F.max("own_repeat").alias("own_repeat"),
                F.min(F.struct("id", "body", "start", "stop")).alias("place"),
            )
            if name_length == length:
                repeated = F.expr("n > 1 or own_repeat")
            else:
                kinds = level.enter_context(held(kinds))
                repeated = F.expr("n > 1")
            covered = found.where("copies = 1").join(kinds.where(repeated).select("name", "stretch"), ["name", "stretch"])
            spans.append(materialize(covered.select("id", "body", "start", (F.col("stop") + length).alias("stop"))))
            if name_length < length:
                stretches = upcoming.enter_context(held(_cut_out(stretches, _unsure(kinds), length)))
    return reduce(DataFrame.union, spans)


def _unsure(kinds: DataFrame) -> DataFrame:
    """Places that need another look: one of the stretches around their name is unique, and the
    name occurs again."""
    names_left = kinds.groupBy("name").agg(
        F.count("*").alias("kinds"), F.min("n").alias("fewest"), F.max("own_repeat").alias("own_repeat")
    ).where("fewest = 1 and (kinds > 1 or own_repeat)")
    return kinds.join(names_left.select("name"), "name").select("place.*", F.least("n", F.lit(2)).alias("copies"))


def _cut_out(stretches: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of each place, taken from the stretch that holds it."""
    wanted = places.groupBy(F.col("id").alias("w_id"), F.col("body").alias("w_body")).agg(
        F.collect_list(F.struct("start", "stop", "copies")).alias("wanted")
    )
    held = stretches.select("id", "body", F.col("start").alias("from"), "bytes").join(
        wanted, F.col("id").eqNullSafe(F.col("w_id")) & (F.col("body") == F.col("w_body"))
    )
    inside = F.filter(
        "wanted",
        lambda w: (w["start"] >= F.col("from")) & (w["stop"] + length <= F.col("from") + F.octet_length("bytes")),
    )
    return (
        held.select("id", "body", "from", "bytes", F.explode(inside).alias("w"))
        .select(
            "id",
            "body",
            "w.start",
            "w.copies",
            F.substring("bytes", (F.col("w.start") - F.col("from") + 1).cast("int"), (F.col("w.stop") - F.col("w.start") + length).cast("int")).alias("bytes"),
        )
        .dropDuplicates(["id", "body", "start", "bytes"])
    )


def cut(data: bytes | None, starts: list[int], stops: list[int]) -> tuple[bytes, list[dict]]:
    """What is left of ``data`` without the given stretches, and the stretches merged."""
    data = data or b""
    merged: list[list[int]] = []
    for start, stop in sorted(zip(starts, stops)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    edges = [0, *(x for span in merged for x in span), len(data)]
    left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return left, [{"start": a, "stop": b} for a, b in merged]


def remove_repeats(docs: DataFrame, length: int = LENGTH, name_lengths: tuple[int, ...] = NAME_LENGTHS) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` of each row of ``doc_id, text``.

    ``kept`` is what remains of the text's UTF-8 bytes; ``removed`` lists the maximal
    removed stretches.  Matches do not cross documents.  A null text is empty.  A repeated
    row repeats all its strings.  Other columns are ignored.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("body"), F.col("text").cast("binary").alias("bytes")
    )
    spans = repeated_spans(rows.where(F.octet_length("bytes") >= length), length, name_lengths)
    gathered = spans.groupBy(F.col("id").alias("s_id"), F.col("body").alias("s_body")).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )

    @F.pandas_udf("kept binary, removed array<struct<start: long, stop: long>>")
    def without(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        none: list[int] = []
        done = [
            cut(t, none if a is None else list(a), none if b is None else list(b)) for t, a, b in zip(texts, starts, stops)
        ]
        return pd.DataFrame(done, columns=["kept", "removed"])

    joined = rows.join(gathered, F.col("id").eqNullSafe(F.col("s_id")) & (F.col("body") == F.col("s_body")), "left")
    return joined.select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.octet_length("bytes"), F.lit(0)).cast("long").alias("n_bytes"),
        without("bytes", "spans.start", "spans.stop").alias("left"),
    ).select("doc_id", "n_bytes", "left.*")
