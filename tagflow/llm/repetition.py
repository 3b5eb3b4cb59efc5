"""Quality rules on repetition: how much of a text stands inside repeated n-grams and lines.

Words get hashes from running sums over the bytes, and n-grams get theirs from running sums
over the words, so one pass serves every n-gram length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest share of a text's characters that may lie in n-grams found twice or more.
NGRAM_LIMITS = {5: 0.20, 7: 0.18, 10: 0.15}
# Largest share that may lie in lines found twice or more.
LINE_LIMIT = 0.30
MIN_WORDS = 10
BASE_NGRAM = 5
SYMBOLS = b"#*$%&|<>"

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
# Odd numbers, so each has an inverse modulo 2**64.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ngram_shares map<int, double>, line_share double"
)


def _rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, equal for equal runs wherever they stand."""
    size = len(values) + 1
    forward = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _STEP)]), dtype=np.uint64)
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _BACK)]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * forward[:-1], dtype=np.uint64)])
    found = (sums[ends] - sums[starts]) * back[starts]
    return (found ^ (found >> np.uint64(32))) * _STEP


def _in_repeats(hashes: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an n-gram that occurs twice or more, the first included."""
    inside = np.zeros(len(hashes), dtype=bool)
    if len(hashes) <= n:
        return inside
    at = np.arange(len(hashes) - n + 1)
    grams = _rolling(hashes, at, at + n)
    order = np.argsort(grams)
    equal = grams[order[1:]] == grams[order[:-1]]
    if equal.any():
        edges = np.zeros(len(hashes) + 1, dtype=np.int64)
        starts = np.union1d(order[1:][equal], order[:-1][equal])
        edges[starts] += 1
        edges[starts + n] -= 1
        inside = np.cumsum(edges[:-1]) > 0
    return inside


def measure(text: bytes | None, lengths: tuple[int, ...] = tuple(NGRAM_LIMITS)) -> tuple:
    """The columns of ``RESULT`` for one UTF-8 text; all zero for null or no word."""
    data = np.frombuffer(text or b"", dtype=np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return 0, 0, int(_IS_SYMBOL[data].sum()), 0, 0, {n: 0.0 for n in lengths}, 0.0
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sizes = points[ends] - points[starts]
    total = int(sizes.sum())
    hashes = _rolling(_BYTE_VALUES[data], starts, ends)
    base = _in_repeats(hashes, BASE_NGRAM)
    shares = {n: float(sizes[base if n == BASE_NGRAM else _in_repeats(hashes, n)].sum() / total) for n in lengths}

    seen: dict[bytes, int] = {}
    for line in text.split(b"\n"):
        if line and not line.isspace():
            seen[line] = seen.get(line, 0) + 1
    repeated = {line: n for line, n in seen.items() if n > 1}
    in_lines = sum(n * sum(len(w.decode("utf-8", "replace")) for w in line.split()) for line, n in repeated.items())
    return (
        len(starts),
        total,
        int(_IS_SYMBOL[data].sum()),
        sum(repeated.values()) - len(repeated),
        int(base.sum()),
        shares,
        in_lines / total,
    )


def judge_repetition(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of ``RESULT``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated 5-grams.
    ``kept``: not so, and no share of characters above its limit.  A null text has no words.
    Columns of these names are replaced; others pass through.
    """

    @F.pandas_udf(RESULT)
    def measured(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in RESULT.replace("map<int, double>", "map").split(", ")]
        return pd.DataFrame([measure(t) for t in texts], columns=names)

    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ngram_shares", "line_share"]
    others = [c for c in docs.columns if c not in (*new, "base_failed", "kept")]
    found = docs.withColumn("_found", measured(F.col(text_col).cast("binary"))).select(*others, "_found.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    fine = F.col("line_share") <= LINE_LIMIT
    for n, limit in NGRAM_LIMITS.items():
        fine = fine & (F.col("ngram_shares")[n] <= limit)
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)
