"""Whole texts to subword ids, with a bounded memory of text parts already encoded.

A byte-level tokenizer first splits a text into pieces and merges bytes only inside a
piece.  A space before a character that is no white space always starts a piece, and a
run of letters always ends one, so a text can be cut there, each distinct part encoded
once and the ids joined: the result equals encoding the text in one call.  Natural text
repeats its words, so most parts are looked up.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# Parts remembered per Python worker in each of its memories, and as many older ones.  This
# bounds the worker's memory and changes no result.
REMEMBERED_PARTS = 150_000
# Characters of text that are split into parts together, apart from a longer text.
SPLIT_TOGETHER = 8_000_000

# Latin letters; a run of them after a space, with no other letter behind it, is one piece.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORD = re.compile(rf"[{_LATIN}]+(?![^\W\d_])")
_SPACE_RUN = re.compile(r" (?:\s|\Z)")
_PART_START = re.compile(r" (?=\S)")

_OPEN: dict[str, "SubwordEncoder"] = {}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; ``path`` defaults to the file in ``$TOKENIZER_DIR``.

    It is read where the job starts and sent to the tasks, so workers need no copy.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Parts(dict):
    """Ids of text parts; a part not yet known is encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode
        self._older: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        self[part] = ids = self._older.get(part) or self._encode(part)
        return ids

    def make_room(self) -> None:
        """Forget the parts that were not used since the memory was last full."""
        if len(self) > REMEMBERED_PARTS:
            self._older = self.copy()
            self.clear()


class SubwordEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._letters = byte_letters()
        self.vocab_size = self._tokenizer.get_vocab_size()
        self._tails = _Parts(self._plain)
        self._known = _Parts(self._encode_part)

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text, without special tokens; nothing for null."""
        if not text:
            return b""
        self._make_room()
        parts = _PART_START.split(text) if _SPACE_RUN.search(text) else text.split(" ")
        return self._plain(parts[0]) + b"".join(map(self._known.__getitem__, parts[1:]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, like ``encode``; texts are taken in groups of bounded size.

        Each distinct part of a group is looked up once, which is much faster than a lookup
        for every word.
        """
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= SPLIT_TOGETHER:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        self._make_room()
        # Texts with runs of spaces cannot be cut at every space.
        whole = {i: self.encode(text) for i, text in enumerate(texts) if _SPACE_RUN.search(text)}
        split = pc.split_pattern(pa.array(["" if i in whole else t for i, t in enumerate(texts)], pa.large_string()), " ")
        offsets = split.offsets.to_numpy()
        follows = np.ones(offsets[-1], dtype=bool)
        follows[offsets[:-1]] = False
        coded = split.values.filter(pa.array(follows)).dictionary_encode()
        known = [self._known[part] for part in coded.dictionary.to_numpy(zero_copy_only=False)]
        firsts = [whole[i] if i in whole else self._plain(t.partition(" ")[0]) for i, t in enumerate(texts)]
        code = np.empty(len(follows), dtype=np.int32)
        code[follows] = coded.indices.to_numpy()
        code[~follows] = len(known) + np.arange(len(texts))

        # Arrow copies the parts' ids in the order of the texts, which leaves them side by side.
        joined = pa.array(known + firsts, pa.large_binary()).take(pa.array(code))
        _, ends, data = joined.buffers()
        ends = np.frombuffer(ends, dtype=np.int64)[offsets] // 4
        ids = np.frombuffer(data or b"", dtype="<u4")
        return [ids[start:stop] for start, stop in zip(ends[:-1], ends[1:], strict=True)]

    def encode_words(self, words: list[str]) -> bytes:
        """The ids of each word with a space before it, joined."""
        self._make_room()
        return b"".join(map(self._known.__getitem__, words))

    def _make_room(self) -> None:
        for parts in (self._known, self._tails):
            parts.make_room()

    def _plain(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids if text else []
        return _packed(ids)

    def _encode_word(self, word: str) -> bytes:
        """A space and a run of letters: one piece, so the merges apply to it as a whole."""
        if word.isascii():
            spelled = self._letters[0x20] + word
        else:
            spelled = (" " + word).encode("utf-8").decode("latin-1").translate(self._letters)
        return _packed([t.id for t in self._model.tokenize(spelled)])

    def _encode_part(self, part: str) -> bytes:
        word = _WORD.match(part)
        if not word:
            return self._plain(" " + part)
        rest = part[word.end() :]
        # A word is also a part of its own, so it is remembered once for both.
        return self._known[word[0]] + self._tails[rest] if rest else self._encode_word(part)


def encoder(definition: str) -> SubwordEncoder:
    """The worker's encoder for this tokenizer definition, made once per process."""
    key = hashlib.sha1(definition.encode("utf-8")).hexdigest()
    if key not in _OPEN:
        _OPEN[key] = SubwordEncoder(definition)
    return _OPEN[key]
