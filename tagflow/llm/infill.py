"""Fill-in-the-middle order: move a passage of a text to its end, behind what surrounds it.

Cuts are drawn in units (words, or characters), while texts are stored as UTF-8 bytes.  A
sparse index translates between the two: it holds only the characters that take more than
one byte, with their place and the bytes they have added so far.  Between two of them, bytes
and characters advance together, so a cut needs one binary search and a subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_P, _S, _M = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

# Bytes looked at together; of a longer text only the index grows.
BLOCK = 1 << 20

RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"
_RESULT = pa.struct(
    [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


class MultibyteIndex:
    """Places of the characters over one byte, and the excess bytes up to and with each."""

    def __init__(self, data: np.ndarray):
        found = [np.flatnonzero(data[at : at + BLOCK] >= 0xC0) + at for at in range(0, len(data), BLOCK)]
        self._bytes = np.concatenate([np.empty(0, dtype=np.int64), *found])
        lead = data[self._bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self._excess = np.concatenate([[0], np.cumsum(excess)])
        # A character's own excess comes behind its first byte.
        self._chars = self._bytes - self._excess[:-1]

    def to_chars(self, byte: int) -> int:
        """Characters before this byte, which must start a character or end the text."""
        return int(byte - self._excess[np.searchsorted(self._bytes, byte)])

    def to_bytes(self, char: int) -> int:
        """Bytes before this character."""
        return int(char + self._excess[np.searchsorted(self._chars, char)])


class WordUnits:
    """Units of a text: runs of the letters A-Z and a-z, and every other character alone."""

    def __init__(self, data: np.ndarray):
        self._data = data
        counts = [np.count_nonzero(self._starts(at)) for at in range(0, len(data), BLOCK)]
        self._before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        self.count = int(self._before[-1])

    def _starts(self, at: int) -> np.ndarray:
        """Which bytes of the block at ``at`` start a unit."""
        part = self._data[max(at - 1, 0) : at + BLOCK]
        letter = ((part | 0x20) - np.uint8(0x61)) < 26
        starts = (part & 0xC0) != 0x80
        starts[1:] &= ~(letter[1:] & letter[:-1])
        return starts[1:] if at else starts

    def to_byte(self, unit: int) -> int:
        """The byte where this unit starts; the text's length for the unit behind the last."""
        if unit == self.count:
            return len(self._data)
        block = int(np.searchsorted(self._before, unit, side="right")) - 1
        return block * BLOCK + int(np.flatnonzero(self._starts(block * BLOCK))[unit - self._before[block]])


def rearrange_text(text: bytes, first: int, second: int, form: str, by_words: bool = True) -> tuple:
    """The columns of ``RESULT`` for one text; the cuts are the draws modulo the units plus one."""
    data = np.frombuffer(text, dtype=np.uint8)
    index = MultibyteIndex(data)
    units = WordUnits(data) if by_words else None
    n = units.count if by_words else index.to_chars(len(text))
    if not text or form == "plain" or any(mark in text for mark in (_P, _S, _M)):
        return n, "plain", None, None, text
    a, b = map(units.to_byte if by_words else index.to_bytes, sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    parts = (_P, prefix, _S, suffix, _M, middle) if form == "psm" else (_S, suffix, _P, prefix, _M, middle)
    chars = index.to_chars(a)
    return n, form, chars, index.to_chars(b) - chars, b"".join(parts)


def rearrange(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    by_words: bool = True,
) -> DataFrame:
    """``docs`` with a struct column ``infill``: the text in fill-in-the-middle order.

    Its fields are ``n`` (units in the text), ``form``, ``prefix_chars`` and ``middle_chars``
    (code points, null for ``plain``) and ``output``.  ``psm`` puts the prefix first, ``spm``
    the suffix; ``plain`` texts stay as they are: ``plain_percent`` of all, empty ones, and
    those that contain a mark already.  A null text counts as empty.  The draws come from a
    hash of the seed and the id, so equal ids (null ones too) get equal draws and reruns
    agree.  A column ``infill`` is replaced; others pass through.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    form = (
        F.when(draw[2] % 100 >= 100 - plain_percent, "plain")
        .when(draw[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )

    @F.arrow_udf(RESULT)
    def reordered(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            rows = zip(texts, *(d.to_pylist() for d in draws), strict=True)
            found = [rearrange_text(t.as_py() or b"", a, b, f, by_words) for t, a, b, f in rows]
            columns = zip(*found, strict=True) if found else [[]] * len(_RESULT)
            yield pa.StructArray.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, _RESULT, strict=True)], fields=list(_RESULT)
            )

    return docs.withColumn("infill", reordered(F.col(text_col).cast("binary"), draw[0], draw[1], form))


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))
