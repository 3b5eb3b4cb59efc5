"""Corpus operators against brute-force versions, on small rows that include odd ones.

All texts here are made up for the tests.
"""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagflow.llm import (
    attention,
    language,
    line_chunks,
    mixing,
    neighbours,
    packing,
    repeats,
    repetition,
    scoring,
    simhash,
    subwords,
    token_store,
)
from tagflow.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, size string, ids string"


def prose(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    """Rows with clashing extra columns; ids count from 1, the last row has none."""
    rows = [(i + 1 if i + 1 < len(texts) else None, t, "en", None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t ", "word", "é ñ ß", "a  b \x1c c\n\n", "<|endoftext|> it's 3rd αβγ", "x" * 5000]
BASE = prose(1, 200)
TEXTS = [BASE, BASE, BASE.replace(BASE.split()[50], "zz", 1), prose(2, 90), *ODD, prose(3, 900), BASE]


@pytest.fixture(scope="module")
def tokenizer():
    import os

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], subwords.DEFAULT_FILE))


def test_texts_encoded_together_equal_the_tokenizer(tokenizer, monkeypatch):
    own = subwords.encoder(subwords.tokenizer_json())
    texts = [*TEXTS, " a", "a ", "a b", " ", "日本語 テキスト ab", "x\u00a0y z"]
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in own.encode_all(texts)] == expected
    monkeypatch.setattr(subwords, "SPLIT_TOGETHER", 1)
    assert [ids.tolist() for ids in own.encode_all(texts)] == expected
    assert list(own.encode_all([])) == []


def test_subwords_equal_the_tokenizer(tokenizer):
    own = subwords.encoder(subwords.tokenizer_json())
    for text in [t for t in TEXTS if t] + ["  lead", "a b ", "tab\t b", "ab’s ñ'ña _x_", "\n\n  x\n \ny", "ª º ab²"]:
        assert own.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 230)}}


def bits_by_hand(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    rows = simhash.simhash_groups(documents(spark, TEXTS)).collect()
    prints = {i + 1: bits_by_hand(t) for i, t in enumerate(TEXTS[:-1])}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows if r.doc_id} == {
        i: (prints[i], group[i]) for i in prints
    }
    assert [r.component_id for r in rows if r.doc_id is None] == [1]


def test_one_row_stays_of_each_simhash_group(spark):
    docs = documents(spark, TEXTS)
    kept = simhash.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.where("doc_id is not null").collect()]
    assert len(ids) == len(set(ids)) and 1 in ids and 2 not in ids


def test_language_of_held_out_texts(spark):
    rows = [(i, prose(i, 60, "abcde" if i % 2 else "klmno"), "aa" if i % 2 else "kk") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, None, "aa"), (61, "12 !", None)], "doc_id long, text string, lang string")
    trees = language.learn(docs.where("doc_id < 40"))
    found = {r.doc_id: r for r in language.identify(docs, trees).collect()}
    assert all(found[i].lang_pred == rows[i][2] and found[i].score > 0.9 for i in range(60))
    assert [(found[i].lang_pred, found[i].score) for i in (60, 61)] == [("und", 0.0)] * 2
    assert language.learn(docs.where("false")) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_copies_are_sampled_like_other_rows(spark, monkeypatch):
    monkeypatch.setattr(language, "ContextTrees", lambda languages, counts: counts)
    docs = spark.createDataFrame([(i, "a", "aa") for i in range(1000)], "doc_id long, text string, lang string")
    assert 50 < language.learn(docs, 100)["n"].sum() < 150


def test_code_length_is_the_sum_over_contexts():
    counts = pd.DataFrame(
        {"lang": "x", "triple": [(10 << 16) | (10 << 8) | 97, (10 << 16) | (97 << 8) | 98], "n": [3, 1]}
    )
    trees = language.ContextTrees(["x"], counts)
    # "a" follows two line breaks 3 times of 3 and one escape; "b" follows it once.
    assert trees.code_lengths(b"ab")[0] == pytest.approx(-np.log2(3 / 4) - np.log2(1 / 2), rel=1e-5)


def test_repeated_passages_keep_their_first_copy(spark):
    passage = prose(9, 60)
    lines = [prose(s, 25) for s in range(20, 26)]
    texts = [f"{prose(4, 30)}\n{passage}\nend", f"other\n{passage}\n{prose(5, 30)}", "\n".join(lines), None, "", "a\n"]
    texts.append("start\n" + "\n".join(lines))
    found = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(documents(spark, texts)).collect()}
    assert found[1].text == texts[0] and found[3].text == texts[2]
    assert found[2].text == f"other\n{prose(5, 30)}" and found[2].lines_removed == 1
    assert found[4].text is None and found[5].text == "" and found[6].text == "a\n"
    assert found[None].lines_removed >= 4 and found[None].text.startswith("start")


@pytest.mark.parametrize("sizes", [[30] * 2, [15] * 4, [20] * 3, [10] * 6, [1] * 25, [19, 1, 30, 2], [3, 0, 18, 0, 5]])
def test_passages_of_short_lines_go_whole(spark, sizes):
    texts, expected = [], []
    for k in range(12):
        passage = "\n".join(prose(1000 * k + j, n) for j, n in enumerate(sizes))
        for copy in (100, 200):
            above, below = ("\n".join(prose(1000 * k + copy + 10 * j + m, 8) for m in range(3)) for j in (1, 2))
            texts.append(f"{above}\n{passage}\n{below}")
            expected.append(texts[-1] if copy == 100 else f"{above}\n{below}")
    found = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(documents(spark, [*texts, None])).collect()}
    assert [found[i + 1].text for i in range(len(texts))] == expected
    assert {found[i].lines_removed for i in range(2, len(texts) + 1, 2)} == {len(sizes)}


def test_repeated_rows_count_as_one_document(spark):
    passage = "\n".join(prose(s, 12) for s in range(70, 74))
    texts = [f"{prose(60, 9)}\n{passage}", f"{passage}\n{prose(61, 9)}"]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[1]), (None, texts[1]), (None, texts[1])]
    found = line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 9, r.text) for r in found) == [(1, texts[0]), *[(2, prose(61, 9))] * 2, *[(9, "")] * 2]


def test_a_copy_that_overlaps_the_first_leaves_it_whole(spark):
    line = prose(8, 10)
    (row,) = line_chunks.drop_repeated_chunks(documents(spark, ["\n".join([line] * 5)])).collect()
    assert (row.text, row.lines_removed) == (f"{line}\n{line}", 3)


def test_repetition_measures_by_hand(spark):
    line = "one two three four five six"
    text = f"{line}\n{line}\n \n" + prose(6, 200) + " #*"
    rows = {r.doc_id: r for r in repetition.judge_repetition(documents(spark, [text, line + " " + line, None])).collect()}
    first = rows[1]
    assert (first.n_words, first.n_symbols, first.n_dup_lines, first.n_repeat_words) == (213, 2, 1, 12)
    assert first.word_chars == sum(map(len, text.split())) and first.kept
    assert first.ngram_shares[5] == pytest.approx(2 * 22 / first.word_chars)
    assert rows[2].base_failed and not rows[2].kept
    assert (rows[None].n_words, rows[None].base_failed) == (0, True)


def spliced(seed):
    """Texts of pieces of one string, most of them about as long as a repeat must be."""
    rng = random.Random(seed)
    whole = "".join(rng.choices("abcdefgh", k=3000))
    pieces = lambda: [whole[at : at + rng.randint(370, 470)] for at in rng.choices(range(2500), k=rng.randint(1, 6))]
    return [rng.choice("xyz").join(pieces()) for _ in range(20)]


P = "".join(random.Random(1).choices("abcdefgh", k=1500))
EDGES = ["a" * 500, "ab" * 300, "x" * 399, None, "é" * 250, P, "q" + P[100:700] + "r" + P[650:1060], P[800:1200], P]


@pytest.mark.parametrize("texts", [EDGES, spliced(1), spliced(2)], ids=["edges", "spliced", "spliced again"])
def test_repeated_strings_equal_brute_force(spark, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(x[i : i + 400] for x in data for i in range(len(x) - 399))
    expected = []
    for x in data:
        gone = np.zeros(len(x), dtype=bool)
        for i in range(len(x) - 399):
            if seen[x[i : i + 400]] > 1:
                gone[i : i + 400] = True
        expected.append((len(x), hashlib.sha256(np.frombuffer(x, np.uint8)[~gone].tobytes()).hexdigest()))
    found = repeats.remove_repeats(documents(spark, texts)).select("doc_id", "n_bytes", F.sha2("kept", 256)).collect()
    assert [tuple(r)[1:] for r in sorted(found, key=lambda r: r.doc_id or 99)] == expected


def test_packed_pieces_give_back_every_document(spark, tokenizer):
    rows = packing.pack(documents(spark, TEXTS), capacity=64).collect()
    pieces = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert len(pieces.get(r.doc_id, b"")) == 4 * r.start
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + bytes(r.ids)
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert pieces[i + 1 if i + 1 < len(TEXTS) else None] == np.array(ids, "<u4").tobytes()
    filled = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert all(n == 64 or n.bit_count() == 1 for n in filled.values())


def test_curve_visits_each_cell_once_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1003, dtype=np.uint64).astype(np.uint32)
    for part in (ids, ids[:1], ids[:0]):
        assert (token_store.from_planes(token_store.to_planes(part, bits), len(part)) == part).all()


def test_token_store_lists_documents_in_order(spark, tokenizer, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 100)
    token_store.write_store(documents(spark, TEXTS), f"{scratch}/store", bits=True)
    found = sorted(token_store.read_documents(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text) in zip(found, [(None, TEXTS[-1]), *enumerate(TEXTS[:-1], 1)], strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, token_store.END_ID], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 60)) for i in range(800)] + [(900, "tiny", 5), (901, "none", 0)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(found) == len(rows) and found["copies"].between(0, 3).all()
    total = sum(r[2] for r in rows)
    sums = found.assign(taken=found["size"] * found["copies"]).groupby("source", dropna=False)
    for source, own in sums:
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 5
    targets = sums["target"].first()
    assert targets["tiny"] == 15 and targets["none"] == 0 and targets.sum() == pytest.approx(total)
    # Sources in order: a, b, c, none, tiny, null with weights 1, 2, 3, 1, 2, 3.
    assert targets["b"] == pytest.approx(2 * targets["a"]) and targets["c"] == pytest.approx(3 * targets["a"])


def test_attention_slopes_and_windows():
    symbols = np.arange(1, 41)
    windows = attention.windows_of(symbols)
    late = windows[:, -attention.STRIDE :].ravel()
    assert late[:41].tolist() == [0, *range(1, 41)] and windows.shape == (3, attention.WINDOW)
    model = attention.AttentionModel(np.arange(2000, 0, -1).astype(float))
    texts = [np.array([5, 6, 7]), np.arange(50)]
    together = model.score(texts)
    assert together == pytest.approx([model.score([t])[0] for t in texts], rel=1e-5)
    changed = np.arange(50)
    changed[-1] = 900
    # A later token can't change the scores of those before it.
    assert model.score([texts[1][:49]])[0] == pytest.approx(model.score([changed[:49]])[0])


def test_texts_to_learn_from_are_encoded_in_groups():
    class Encoder:
        groups: list = []

        def encode_all(self, texts):
            self.groups.append(len(texts))
            return [np.full(len(text.split()), 7, dtype=np.uint32) for text in texts]

    # Texts made up for this test; two hold no word.
    found = list(scoring._encoded([b"a b", None, b"c", b" ", b"d e f"] * 40, Encoder()))
    assert [len(ids) for ids in found] == [3, 2, 4] * 40
    assert Encoder.groups == [120]


def test_attention_works_on_few_windows_at_a_time_and_bears_large_scores():
    model = attention.AttentionModel(np.arange(2000, 0, -1).astype(float))
    rng = np.random.default_rng(4)
    windows = rng.integers(0, 1000, (3 * attention.SLOPES_TOGETHER + 5, attention.WINDOW))
    classes = rng.integers(-1, attention.CLASSES, (len(windows), attention.STRIDE))
    whole = model._summed_slopes(windows, classes, np.float32(1 / (classes >= 0).sum()))
    for name, slope in model._slopes(windows, classes).items():
        assert np.allclose(slope, whole[name], atol=1e-6), name
    ids = [rng.integers(0, 2000, 50)]
    model.weights["bias"] += 500
    high = model.score(ids)
    model.weights["bias"] -= 500
    assert np.allclose(high, model.score(ids), rtol=1e-4)


def test_attention_slopes_equal_numeric_derivatives():
    model = attention.AttentionModel(np.arange(2000, 0, -1).astype(float))
    rng = np.random.default_rng(2)
    model.weights = {name: w.astype(np.float64) + 0.3 * rng.standard_normal(w.shape) for name, w in model.weights.items()}
    ids = rng.integers(0, 60, 70)
    windows = attention.windows_of(model.symbol[ids])
    classes = np.full(windows.shape[0] * attention.STRIDE, -1)
    classes[: len(ids)] = model.token_class[ids]

    def loss():
        logits = model._forward(windows)[-1].reshape(-1, attention.CLASSES)[: len(ids)]
        return (np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(len(ids)), classes[: len(ids)]]).mean()

    slopes = model._slopes(windows, classes.reshape(-1, attention.STRIDE))
    for name, weights in model.weights.items():
        for at in [np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape), (3,) * weights.ndim]:
            value = weights[at]
            sides = []
            for weights[at] in (value + 1e-5, value - 1e-5):
                sides.append(loss())
            weights[at] = value
            assert slopes[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-5, rel=1e-4, abs=1e-8)


def test_word_scores_equal_the_counts(spark):
    docs = documents(spark, TEXTS)
    found = scoring.score_documents(docs, "coalesce(doc_id, 0) % 3 <> 1").collect()
    tokens = {(i + 1 if i + 1 < len(TEXTS) else None): [*(t or "").encode().lower().split(), "end"] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in tokens.items() if (i or 0) % 3 != 1 for w in ws)
    n = sum(counts.values())
    assert len(found) == len(TEXTS)
    for r in found:
        ws = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        expected = sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in ws)
        assert r.base_score == pytest.approx(expected) and r.score < 0


def test_training_windows_leave_out_empty_texts_and_spread_copies(spark, monkeypatch):
    definition = spark.sparkContext.broadcast(subwords.tokenizer_json())
    model = attention.AttentionModel(np.ones(subwords.encoder(definition.value).vocab_size))
    rows = [(i, b"one two" if i < 400 else None if i % 2 else b" \n") for i in range(1000)]
    texts = spark.createDataFrame(rows, "doc_id long, text binary")
    assert len(scoring._training_windows(texts, definition, model)[0]) == 400
    monkeypatch.setattr(scoring, "TRAIN_WINDOWS", 100 * scoring.WINDOWS_PER_DOCUMENT)
    assert 50 < len(scoring._training_windows(texts, definition, model)[0]) < 150


def test_context_model_learns_from_every_text(spark):
    definition = spark.sparkContext.broadcast(subwords.tokenizer_json())
    own = subwords.encoder(definition.value)
    text = " ".join(["red", "green", "blue"] * 200).encode()
    (ids,) = scoring._ids(own, [scoring.words_of(text)])
    model = attention.AttentionModel(np.bincount(ids, minlength=own.vocab_size).astype(float))
    before = model.score([ids])[0]
    texts = spark.createDataFrame([(i, text) for i in range(600)] + [(600, None)], "doc_id long, text binary")
    assert scoring._train_on_all(texts, definition, model) == 600 * len(attention.windows_of(ids))
    assert model.score([ids])[0] > before + 1


def test_texts_are_encoded_once_for_counts_and_learning(spark):
    definition = spark.sparkContext.broadcast(subwords.tokenizer_json())
    own = subwords.encoder(definition.value)
    texts = [b"Red green  blue", None, b" ", b"green tea"] * 5
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    coded = scoring._with_ids(rows, definition)
    expected = scoring._ids(own, [scoring.words_of(t) for t in texts])
    found = {r.doc_id: np.frombuffer(r.ids, dtype=scoring._id_type(own.vocab_size)).tolist() for r in coded.collect()}
    assert found == {i: ids.tolist() for i, ids in enumerate(expected)}
    counts = np.bincount(np.concatenate(expected), minlength=own.vocab_size)
    assert (scoring._subword_counts(coded, own.vocab_size) == counts).all()
    # Without the texts, only their ids are left to learn from; ten texts hold no word.
    model = attention.AttentionModel(counts.astype(float))
    assert scoring._train_on_all(coded.drop("text"), definition, model) == 10


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    middle = rng.standard_normal((40, 16))
    vectors = np.concatenate([middle, middle[:20] + 0.03 * rng.standard_normal((20, 16)), middle[:1] + 0.02 * rng.standard_normal((45, 16))])
    rows = [(i, v.tolist(), i % 2 if i < 60 else 0) for i, v in enumerate(vectors)] + [(200, vectors[3].tolist(), 1)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1), (304, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in neighbours.near_duplicates(table).collect()}
    x = np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert [found[r[0]].n_links for r in rows] == linked.sum(axis=1).tolist()
    assert found[200].component_id == 3 and not found[200].kept
    assert all(found[i].n_links == 0 and found[i].kept for i in range(300, 305))


def test_tight_groups_of_embeddings_are_linked(spark):
    rng = np.random.default_rng(4)
    middles = np.eye(24)[:3].copy()
    middles[1] = 0.985 * middles[0] + np.sqrt(1 - 0.985**2) * middles[1]
    vectors = np.repeat(middles, 100, axis=0) + 0.0005 * rng.standard_normal((300, 24))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    found = sorted(neighbours.near_duplicates(table).collect())
    assert [(r.n_links, r.component_id) for r in found] == [(199, 0)] * 200 + [(99, 200)] * 100


def test_missed_embedding_links_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "audit", lambda *_: 0.5)
    monkeypatch.setattr(neighbours, "MAX_ROUNDS", 1)
    table = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(RuntimeError, match="50.0%"):
        neighbours.near_duplicates(table)


def test_empty_tables(spark):
    docs = documents(spark, TEXTS).where("false")
    sized = docs.select("doc_id", "source", F.lit(1).cast("long").alias("size"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [
        simhash.simhash_groups(docs),
        line_chunks.drop_repeated_chunks(docs),
        repetition.judge_repetition(docs),
        repeats.remove_repeats(docs),
        packing.pack(docs),
        mixing.mix(sized),
        neighbours.near_duplicates(vectors),
        scoring.score_documents(docs, "true"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
