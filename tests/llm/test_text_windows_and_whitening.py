"""Fill-in-the-middle order, repeated word windows and whitening against brute-force versions.

All texts and vectors here are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagflow.llm import exact_eigen, infill, whitening, word_windows

DOCS = "doc_id long, text string, n long, own string, row string"


def prose(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def infill_by_hand(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


ODD = [None, "", " ", "word", "é", "日本語 🙂 text<", "a<P>b", "x" * 3000, "S>é\n<", "ß" * 500, prose(1, 20000, "abcé🙂")]


def test_infill_equals_a_plain_version_and_is_reversible(spark):
    rows = [(i if i else None, text, i, "x", "y") for i, text in enumerate(ODD * 12)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("infill", F.lit("old"))
    moved = infill.rearrange(docs)
    assert moved.columns == docs.columns
    back = infill.restored_text(F.col("infill.output"), F.col("infill.form"))
    found = moved.select("doc_id", "text", "own", "infill", back.alias("back")).collect()
    assert len(found) == len(rows) and {r.own for r in found} == {"x"}
    assert {r.infill.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r.infill) == infill_by_hand(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert infill.rearrange(docs.where("false")).count() == 0


def test_infill_cuts_across_blocks_and_by_characters(monkeypatch):
    monkeypatch.setattr(infill, "BLOCK", 7)
    for text in [t for t in ODD if t and len(t) < 3001]:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        index, units = infill.MultibyteIndex(data), infill.WordUnits(data)
        assert units.count == len(re.findall(r"[A-Za-z]+|[^A-Za-z]", text))
        for char in range(0, len(text) + 1, 1 + len(text) // 50):
            byte = len(text[:char].encode())
            assert (index.to_bytes(char), index.to_chars(byte)) == (byte, char)
        n, _, prefix, middle, output = infill.rearrange_text(text.encode(), 3, 10**9, "psm", by_words=False)
        if middle is not None:
            a, b = sorted((3 % (n + 1), 10**9 % (n + 1)))
            assert (n, prefix, middle) == (len(text), a, b - a)
            assert output.decode() == f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def without_repeats_by_hand(rows, size):
    first, texts = {}, [(2**70 if i is None else i, (t or "").encode().split()) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            first[window] = min(first.get(window, i), i)
    for i, words in texts:
        gone = set()
        for k in range(len(words) - size + 1):
            if first[tuple(words[k : k + size])] < i:
                gone |= set(range(k, k + size))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        yield len(words), len(gone), kept


@pytest.mark.parametrize(("size", "slice_bytes"), [(13, None), (13, 50), (3, None), (1, None)])
def test_repeated_word_windows_equal_a_plain_version(spark, monkeypatch, size, slice_bytes):
    if slice_bytes:
        cut = word_windows.word_slices
        monkeypatch.setattr(word_windows, "word_slices", lambda text, overlap: cut(text, overlap, slice_bytes))
    rng, shared = random.Random(size), [prose(s, 40) for s in range(4)]
    texts = [" ".join(rng.choice([prose(rng.random(), 30), rng.choice(shared)]) for _ in range(4)) for _ in range(40)]
    texts += [None, "", "a", "b " * 400, "b\t\x0bb\x0c" * 200, "é ß " * 30, shared[0].replace(" ", "\n"), shared[1], prose(9, 30_000)]
    ids = [None if i % 17 == 3 else i // 2 for i in range(2 * len(texts))]
    rng.shuffle(ids)
    rows = [(i, t) for i, t in zip(ids, texts * 2, strict=True)]
    docs = spark.createDataFrame([(i, t, k, "x", "y") for k, (i, t) in enumerate(rows)], DOCS).repartition(5)
    found = word_windows.remove_repeated_windows(docs, window=size)
    assert found.columns == [*docs.columns, "windows"]
    got = {r.n: r for r in found.collect()}
    assert len(got) == len(rows)
    for k, expected in enumerate(without_repeats_by_hand(rows, size)):
        assert (got[k].doc_id, got[k].text) == rows[k]
        assert (got[k].windows.n_words, got[k].windows.n_removed, got[k].windows.kept) == expected
        assert sum(r.stop - r.start for r in got[k].windows.removed) == expected[1]


def test_no_documents_have_no_repeated_windows(spark):
    assert word_windows.remove_repeated_windows(spark.createDataFrame([], DOCS)).count() == 0


VECTORS = "vec_id long, embedding array<float>, n long, whitening string"


def whitened(spark, vectors):
    rows = [(i, v, i, "old") for i, v in enumerate(vectors)]
    usable = whitening.usable(spark.createDataFrame(rows, VECTORS))
    fitted = whitening.fit(usable, components=5)
    return fitted, whitening.whiten(usable, fitted)


def test_whitening_equals_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8))).astype(np.float32)
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1e30] * 8, [1.0] * 7]
    fitted, frame = whitened(spark, [*good.tolist(), *odd, good[0].tolist()])
    rows = sorted(frame.collect(), key=lambda r: r.vec_id)
    assert frame.columns == ["vec_id", "embedding", "n", "whitening"]
    grid = np.floor(64 * np.vstack([good, good[:1]]).astype(np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(grid), grid.sum(axis=0)
    assert [r.whitening.deviation for r in rows] == ((n * grid - sums) ** 2).sum(axis=1).tolist()
    values, vectors = np.linalg.eigh(np.cov(grid.T, bias=True))
    assert np.allclose(fitted.variances, values[::-1][:5], rtol=1e-10)
    assert np.isclose(fitted.total_variance, values.sum())
    expected = (grid - sums / n) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs([r.whitening.whitened for r in rows]), np.abs(expected), atol=1e-8)
    assert whitening.identity_error(frame, 5) < 1e-10


def test_whitening_of_equal_and_missing_variances(spark):
    axes = [[float(s * (i == k)) for k in range(4)] + [7.0] for i in range(4) for s in (1, -1)]
    fitted, frame = whitened(spark, axes)
    assert len(fitted.variances) == 4 and len(set(fitted.variances)) == 1
    assert whitening.identity_error(frame, 4) < 1e-10
    fitted, frame = whitened(spark, [[2.0, 3.0]] * 3)
    assert len(fitted.variances) == 0 and [r.whitening.whitened for r in frame.collect()] == [[]] * 3
    assert whitened(spark, [None])[1].count() == 0
    # The second column follows from the first, so two directions are left.
    fitted, frame = whitened(spark, [[2e9 * k, 1.0 - k, 5.0 * k * k] for k in range(9)])
    assert len(fitted.variances) == 2 and whitening.identity_error(frame, 2) < 1e-4


def test_polynomial_and_roots_of_small_matrices():
    rng = np.random.default_rng(5)
    for size in (1, 2, 5, 9):
        half = rng.integers(-9, 10, (size, size))
        matrix = (half @ half.T).tolist()
        residues = {p: exact_eigen.polynomial_modulo(matrix, p) for p in exact_eigen.primes_for(matrix)}
        polynomial = exact_eigen.join_residues(residues)
        assert np.allclose(polynomial[::-1], np.poly(np.array(matrix, dtype=float)), rtol=1e-6, atol=1e-3)
        for k, value in enumerate(np.linalg.eigvalsh(np.array(matrix, dtype=float))[::-1], 1):
            root = exact_eigen.find_root(polynomial, k)
            assert np.isclose(root.units / 2**root.scale if root else 0.0, value, atol=1e-6)
