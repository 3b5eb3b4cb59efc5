"""Pipeline stages on small tables whose columns bear names that operators use themselves.

All texts here are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagflow.llm import line_chunks, mixing

CLASHING = ["n", "parts", "shift", "p_size", "t_source", "gone", "s_id", "s_body", "score", "size", "lines_removed", "_others"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = "\n".join(prose(s, 15) for s in (900, 901, 902, 903))
    texts = [prose(k, 80) for k in range(30)]
    texts[3] = texts[2].upper()  # a near duplicate, yet no repeated passage
    texts[10], texts[20] = f"{texts[10]}\n{passage}\n{prose(50, 9)}", f"{prose(51, 9)}\n{passage}\n{texts[20]}"
    texts[5], texts[6] = None, "12 !?"
    rows = [(k, t, "en", "ab"[k % 2], len(t or ""), *[f"{c}{k}" for c in CLASHING]) for k, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame(rows, ", ".join([columns, *(f"{c} string" for c in CLASHING)]))


def travelled_along(found):
    return all(r[c] == f"{c}{r.doc_id}" for r in found for c in CLASHING)


def test_each_stage_does_its_work_and_keeps_other_columns(spark, docs):
    left, ids = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, None)
        assert left.columns == docs.columns
        rows = left.collect()
        assert travelled_along(rows)
        ids.append([r.doc_id for r in rows])
        left = spark.createDataFrame(rows, docs.schema)
        if len(ids) == 2:
            text = {r.doc_id: r.text for r in rows}
            assert prose(902, 15) in text[10] and prose(902, 15) not in text[20] and prose(20, 80) in text[20]
            assert all(r.n_chars == len(r.text) for r in rows)
    assert sorted(ids[0]) == [k for k in range(30) if k not in (5, 6)]
    assert sorted(ids[1]) == sorted(ids[0])
    assert set(ids[1]) - set(ids[2]) == {3}
    assert set(ids[3]) <= set(ids[2]) and max(map(ids[3].count, ids[3])) <= 3
    packed = corpus_pipeline.STAGES[-1][1](spark, left, None).collect()
    assert {r.doc_id for r in packed} == set(ids[3])


def test_stages_accept_an_empty_table(spark, docs):
    left = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, None)
        assert left.count() == 0


def test_operators_keep_columns_of_any_name(spark, docs):
    names = [c for c in docs.columns if c != "lines_removed"]
    cut = line_chunks.drop_repeated_chunks(docs)
    assert cut.columns == [*names, "lines_removed"] and cut.where("gone = concat('gone', doc_id)").count() == 30
    mixed = mixing.mix(docs.withColumn("size", F.coalesce("n_chars", F.lit(0))))
    assert mixed.columns == [*docs.columns, "source_size", "target", "copies"]
    assert mixed.where("n = concat('n', doc_id) and shift = concat('shift', doc_id)").count() == 30
