"""Language-model scores of documents: corpus word counts and an attention model.

Words are counted over all training documents.  The counts give a plain word score, the
subword counts of the attention model and, by their sum, the size of the corpus.  The counts
of the most frequent words travel to the tasks that score documents; the other words of a
document meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from copy import copy

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tagflow.llm.attention import BATCH, STRIDE, WINDOW, AttentionModel, windows_of
from tagflow.llm.subwords import encoder, tokenizer_json
from tagflow.sources.workspace import materialize

# The token after the last word; no word holds a space.
END = b" end"
END_ID = 0

# Words whose counts are sent to every task: a bound on what is broadcast.
FREQUENT_WORDS = 100_000
# Distinct words that a task counts before it hands them on.
COUNTED_TOGETHER = 500_000
# Windows of text that the attention model is first fitted to, at most about.
TRAIN_WINDOWS = 60_000
WINDOWS_PER_DOCUMENT = 20
# Windows that are mixed before a task learns from them, apart from a longer text.
MIXED_TOGETHER = 16_384
# Words encoded for training, and words scored together, apart from a longer text.
ENCODED_TOGETHER = 100_000
SCORED_TOGETHER = 300_000


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of bytes without ASCII white space, A-Z in lower case."""
    return text.lower().split() if text else []


def _ids(subwords, texts: list[list[bytes]]) -> list[np.ndarray]:
    """Subword ids of each text's words, every word with a space before it, and of the end."""
    spelled = [b" ".join([b"", *words]).decode("utf-8", "replace") for words in texts]
    return [np.append(ids, np.uint32(END_ID)) for ids in subwords.encode_all(spelled)]


def _encoded(texts: Iterable[bytes | None], subwords) -> Iterator[np.ndarray]:
    """Subword ids of each text that holds a word; texts are encoded in groups, which is faster."""
    some, size = [], 0
    for words in filter(None, map(words_of, texts)):
        some.append(words)
        size += len(words)
        if size > ENCODED_TOGETHER:
            yield from _ids(subwords, some)
            some, size = [], 0
    yield from _ids(subwords, some)


def _with_ids(rows: DataFrame, definition) -> DataFrame:
    """The rows, kept on disk, with the subword ids of their ``text`` in ``ids``.

    Texts are encoded here, once; counting, learning and scoring read the ids.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = encoder(definition.value)
        kind = _id_type(subwords.vocab_size)
        for batch in batches:
            start, some, size = 0, [], 0
            for stop, text in enumerate(batch["text"], 1):
                some.append(words_of(text))
                size += len(some[-1])
                if size > ENCODED_TOGETHER or stop == len(batch):
                    yield batch[start:stop].assign(ids=[ids.astype(kind).tobytes() for ids in _ids(subwords, some)])
                    start, some, size = stop, [], 0

    schema = StructType([*rows.schema.fields, StructField("ids", BinaryType())])
    return materialize(rows.mapInPandas(encode, schema))


def _id_type(vocab_size: int) -> str:
    """The smallest type that holds every id."""
    return "<u2" if vocab_size <= 1 << 16 else "<u4"


def _ids_to_learn(batch: pd.DataFrame, subwords) -> Iterator[np.ndarray]:
    """Subword ids of each text that holds a word, from ``ids`` if the batch has them."""
    if "ids" not in batch:
        return _encoded(batch["text"], subwords)
    kind = _id_type(subwords.vocab_size)
    # A text without words has the end alone.
    return (ids for ids in (np.frombuffer(ids, dtype=kind) for ids in batch["ids"]) if len(ids) > 1)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over the rows of ``text`` (binary), the end of each text included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text))
            seen[END] += len(batch)
            if len(seen) > COUNTED_TOGETHER:
                yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _subword_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often each subword id occurs in the ``ids`` of the texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                np.add.at(total, np.frombuffer(ids, dtype=_id_type(size)).astype(np.intp), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    found = texts.select("ids").mapInPandas(count, "id long, n double").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size)
    counts[found["id"].to_numpy(dtype=np.int64)] = found["n"].to_numpy()
    return counts


def _windows_and_goals(ids: np.ndarray, symbol: np.ndarray, token_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text's tokens and the classes of the tokens that each scores."""
    windows = windows_of(symbol[ids])
    goals = np.full(len(windows) * STRIDE, -1, dtype=np.int32)
    goals[: len(ids)] = token_class[ids]
    return windows, goals.reshape(-1, STRIDE)


def _train_on_all(texts: DataFrame, definition, model: AttentionModel) -> int:
    """Train the fitted model further on every window of the texts; returns their number.

    Each task trains a copy on its own texts.  The mean of the copies, weighted by their
    windows, becomes the model, so only weights travel, whatever the size of the corpus.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def mixed(batches: Iterator[pd.DataFrame], own: AttentionModel) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        subwords, rng = encoder(definition.value), np.random.default_rng(7)

        def dealt(some: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            windows, goals = (np.concatenate(part) for part in zip(*some))
            order = rng.permutation(len(windows))
            for at in range(0, len(order), BATCH):
                yield windows[order[at : at + BATCH]], goals[order[at : at + BATCH]]

        some, size = [], 0
        for batch in batches:
            for ids in _ids_to_learn(batch, subwords):
                some.append(_windows_and_goals(ids, own.symbol, own.token_class))
                size += len(some[-1][0])
                if size >= MIXED_TOGETHER:
                    yield from dealt(some)
                    some, size = [], 0
        if some:
            yield from dealt(some)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = copy(shared.value)
        own.weights = dict(own.weights)
        n = own.train_further(mixed(batches, own))
        if n:
            flat = np.concatenate([w.ravel() for w in own.weights.values()])
            yield pd.DataFrame({"n": [n], "weights": [flat.tobytes()]})

    def weighted(row) -> np.ndarray:
        return row.n * np.append(np.frombuffer(row.weights, dtype=np.float32).astype(np.float64), 1.0)

    zero = np.zeros(sum(w.size for w in model.weights.values()) + 1)
    learnt = texts.select("ids" if "ids" in texts.columns else "text").mapInPandas(learn, "n long, weights binary").rdd.map(weighted)
    *total, n = learnt.treeAggregate(zero, np.add, np.add)
    if n:
        ends = np.cumsum([w.size for w in model.weights.values()])[:-1]
        parts = np.split(np.array(total) / n, ends)
        model.weights = {k: part.reshape(w.shape).astype(np.float32) for (k, w), part in zip(model.weights.items(), parts)}
    return int(n)


def _training_windows(texts: DataFrame, definition, model: AttentionModel) -> tuple[np.ndarray, np.ndarray]:
    """A bounded sample of windows, spread evenly over the rows of ``doc_id, text`` that hold words."""
    texts = texts.where(F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"))
    total = max(1, texts.count())
    scale = 1_000_000
    share = -(-TRAIN_WINDOWS * scale // (WINDOWS_PER_DOCUMENT * total))
    some = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(scale)) < share)
    symbol, token_class = model.symbol, model.token_class

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = encoder(definition.value)
        for batch in batches:
            rows = []
            for ids in _ids_to_learn(batch, subwords):
                windows, goals = _windows_and_goals(ids, symbol, token_class)
                pick = np.random.default_rng((goals >= 0).sum()).permutation(len(windows))[:WINDOWS_PER_DOCUMENT]
                rows += [(windows[k].astype("<i4").tobytes(), goals[k].tobytes()) for k in pick]
            yield pd.DataFrame(rows, columns=["window", "goal"])

    found = some.mapInPandas(sample, "window binary, goal binary").toPandas().sort_values(["window", "goal"])
    read = lambda column, width: np.frombuffer(b"".join(found[column]), dtype="<i4").reshape(-1, width)
    return read("window", WINDOW), read("goal", STRIDE)


def score_documents(docs: DataFrame, learn_from: str, tokenizer_path: str | None = None) -> DataFrame:
    """Scores of each row of ``doc_id, text``; the model learns from rows where ``learn_from`` holds.

    Returns ``doc_id`` and ``learnt``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that the training texts hold), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts) and ``score`` (by the attention model).  A null text is empty; one
    row comes back per row, whatever its id.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.expr(learn_from).alias("learnt")
    )
    rows = _with_ids(rows, definition)
    train = rows.where("learnt").select("doc_id", "text", "ids")
    words = materialize(count_words(train.select("text")))
    n_all, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocab_size = encoder(definition.value).vocab_size
    model = AttentionModel(_subword_counts(train, vocab_size))
    model.train(*_training_windows(train, definition, model))
    _train_on_all(train, definition, model)
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    known = spark.sparkContext.broadcast(dict(zip(map(bytes, frequent["word"]), frequent["n"].tolist())))
    shared = spark.sparkContext.broadcast(model)
    scale = n_all + 0.5 * (n_distinct + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start, some, size = 0, [], 0
            for stop, text in enumerate(batch["text"], 1):
                some.append(words_of(text))
                size += len(some[-1])
                if size > SCORED_TOGETHER or stop == len(batch):
                    ids = [np.frombuffer(ids, dtype=_id_type(vocab_size)) for ids in batch["ids"][start:stop]]
                    yield _scored(batch[start:stop], some, shared.value.score(ids), known.value, scale)
                    start, some, size = stop, [], 0

    parts = rows.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        score, "row long, doc_id long, learnt boolean, word binary, n long, known long, base double, score double"
    )
    # A row of a document or of one of its rarer words; only the latter find a count.
    met = parts.join(words.withColumnRenamed("n", "corpus_n"), "word", "left")
    is_word = F.col("score").isNull()
    chance = F.log10((F.coalesce("corpus_n", F.lit(0)) + 0.5) / F.lit(float(scale)))
    return (
        met.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.bool_or("learnt").alias("learnt"),
            F.sum("n").alias("n_tokens"),
            F.sum(F.when(is_word & F.col("corpus_n").isNotNull(), F.col("n")).otherwise(F.col("known"))).alias("n_known"),
            F.lit(int(n_all)).cast("long").alias("train_tokens"),
            F.sum(F.when(is_word, F.col("n") * chance).otherwise(F.col("base"))).alias("base_score"),
            F.max("score").alias("score"),
        )
        .drop("row")
    )


def _scored(
    rows: pd.DataFrame, texts: list[list[bytes]], scores: np.ndarray, counts: dict[bytes, int], scale: float
) -> pd.DataFrame:
    """One row per document, with the score of its frequent words, and one per rarer word.

    ``texts`` has the words of each of the ``rows``, ``scores`` what the attention model gives it.
    """
    tokens = pa.array([token for words in texts for token in (*words, END)], pa.binary()).dictionary_encode()
    distinct = tokens.dictionary.to_numpy(zero_copy_only=False).tolist()
    corpus_n = np.array([counts.get(word, 0) for word in distinct], dtype=np.float64)
    code = tokens.indices.to_numpy()
    place = np.repeat(np.arange(len(texts)), [len(words) + 1 for words in texts])
    common = corpus_n[code] > 0
    n_common = np.bincount(place[common], minlength=len(texts))
    chance = np.log10((corpus_n + 0.5) / scale)
    base = np.bincount(place[common], weights=chance[code[common]], minlength=len(texts))
    pairs, n_rare = np.unique(place[~common] * len(distinct) + code[~common], return_counts=True)
    place_of_rare, rare = np.divmod(pairs, len(distinct))

    # The key of a document's own row is no word, and differs so that rows spread.
    own = [b" %d" % row for row in rows["row"]]
    out = rows[["row", "doc_id", "learnt"]].astype({"doc_id": "Int64"})
    out = out.iloc[np.concatenate([np.arange(len(texts)), place_of_rare])].reset_index(drop=True)
    none = np.zeros(len(rare))
    out["word"] = own + [distinct[i] for i in rare.tolist()]
    out["n"] = np.concatenate([n_common, n_rare])
    out["known"] = np.concatenate([n_common, none]).astype(np.int64)
    out["base"] = np.concatenate([base, none])
    out["score"] = pd.array(np.concatenate([scores, none + np.nan]), dtype="Float64")
    return out
