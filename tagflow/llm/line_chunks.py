"""Removal of passages that many documents repeat, by content-defined chunks of lines.

The chunks of a document are the shortest runs of lines with ``MIN_WORDS`` words that start
or end at each of its lines.  They overlap, and nothing outside a chunk decides where it
begins or ends, so a passage gets the same chunks wherever it stands, and they cover every
line of a passage that has enough words.  Of every repeated chunk the first copy stays and
the others go, after a comparison of their bytes.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.llm import passengers
from tagflow.sources.workspace import materialize

# A repeated passage is removed if it has so many words.
MIN_WORDS = 20

WORD = r"[^\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD))


def chunks(docs: DataFrame) -> DataFrame:
    """One row per chunk of the texts of ``id, body, text``.

    ``start`` and ``stop`` are the first and last line number (from 0) and ``h`` is a hash
    over the hashes of the lines.  Lines without words count for nothing; those between two
    lines with words belong to the first of them.
    """
    doc = Window.partitionBy("id", "body")
    lines = docs.select("id", "body", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line")).select(
        "id", "body", "pos", F.xxhash64("line").alias("h"), _words(F.col("line")).alias("words")
    )
    in_order = doc.orderBy("pos")
    # Rows that repeat both id and text are one document: each of its lines counts once.
    once = lines.where("words > 0").withColumn("last", F.lag("pos").over(in_order)).where("not pos <=> last")
    counted = (
        once
        .withColumns({"until": F.sum("words").over(in_order), "next": F.lead("pos").over(in_order)})
        .select(
            "id", "body", "until", (F.col("until") - F.col("words")).alias("before"),
            F.struct("pos", "h", "until", (F.col("until") - F.col("words")).alias("before"),
                     F.coalesce(F.col("next") - 1, "pos").alias("stop")).alias("line"),
        )
    )
    # Each line has a word at least, which bounds the lines that these ranges hold.
    ahead = F.collect_list("line").over(doc.orderBy("before").rangeBetween(0, MIN_WORDS - 1))
    behind = F.collect_list("line").over(doc.orderBy("until").rangeBetween(1 - MIN_WORDS, 0))
    runs = counted.withColumn("ahead", ahead).withColumn("behind", behind)
    from_here = F.when(F.element_at("ahead", -1)["until"] - F.col("before") >= MIN_WORDS, F.col("ahead"))
    # Without its last line a run must be long enough too, or it is also one that starts at a line.
    to_here = F.when(F.col("before") - F.element_at("behind", 1)["before"] >= MIN_WORDS, F.col("behind"))
    return runs.select("id", "body", F.explode(F.array_compact(F.array(from_here, to_here))).alias("run")).select(
        "id",
        "body",
        F.element_at("run", 1)["pos"].alias("start"),
        F.element_at("run", -1)["stop"].alias("stop"),
        F.xxhash64(F.col("run")["h"]).alias("h"),
    )


def drop_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text, and ``lines_removed``.

    A line goes if it lies in a run of lines with ``MIN_WORDS`` words or more that stands
    earlier too: in a document with a smaller id (null ids come last), or further up.  Rows with equal id and text count as one document and
    come out alike.  A null text stays null; a text that loses all its lines is empty.
    Other columns pass through, whatever their names (``lines_removed`` is replaced).
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text"))
    texts = texts.where("text is not null")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "body", "start", "stop")
    cut = materialize(chunks(texts)).withColumn("place", place)
    firsts = cut.groupBy("h").agg(F.count("*").alias("n"), F.min("place").alias("first")).where("n > 1")
    # Where a copy overlaps the one that stays, only the lines after that one can go.
    here = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("body") == F.col("first.body"))
    gone_from = F.when(here, F.greatest("start", F.col("first.stop") + 1)).otherwise(F.col("start"))
    is_first = F.col("place") == F.col("first")
    suspects = cut.join(firsts.select("h", "first"), "h").groupBy("id", "body").agg(
        F.collect_set(F.struct("h", "start", "stop", gone_from.alias("gone_from"), is_first.alias("is_first"))).alias("spans")
    )
    same_doc = F.col("id").eqNullSafe(F.col("s_id")) & (F.col("body") == F.col("s_body"))
    size = F.col("span.stop") - F.col("span.start") + 1
    spelled = materialize(
        texts.join(suspects.withColumnsRenamed({"id": "s_id", "body": "s_body"}), same_doc)
        .select("id", "body", F.split("text", "\n", -1).alias("lines"), F.explode("spans").alias("span"))
        .select(
            "id",
            "body",
            "span.*",
            F.array_join(F.filter(F.slice("lines", F.col("span.start") + 1, size), lambda line: line.rlike(WORD)), "\n").alias("chunk"),
        )
    )
    # Equal hashes only make a suspect: the bytes must equal those of the copy that stays.
    stays = spelled.where("is_first").select("h", F.col("chunk").alias("first_chunk")).distinct()
    doomed = (
        spelled.where("not is_first")
        .join(stays, "h")
        .where("chunk = first_chunk")
        .groupBy(F.col("id").alias("s_id"), F.col("body").alias("s_body"))
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("gone_from", "stop")))).alias("gone"))
    )
    rows = passengers.pack(docs, id_col, text_col).withColumn("_doc", F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body")))
    found = rows.join(
        doomed, F.col("_doc.id").eqNullSafe(F.col("s_id")) & (F.col("_doc.body") == F.col("s_body")), "left"
    )
    kept = F.array_join(
        F.filter(F.split(text_col, "\n", -1), lambda line, i: ~F.array_contains("gone", i)), "\n"
    )
    left = found.withColumns(
        {
            text_col: F.when(F.col("gone").isNull(), F.col(text_col)).otherwise(kept),
            "lines_removed": F.coalesce(F.size("gone"), F.lit(0)),
        }
    )
    return passengers.unpack(left, docs.columns, id_col, text_col, new=("lines_removed",))
