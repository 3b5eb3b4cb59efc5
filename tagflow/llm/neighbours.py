"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its nearest neighbours found so far.  The first lists come from
vectors that lie next to each other when sorted by random hyperplane signs.  Then, round by
round, vectors that share a neighbour are compared with each other, because neighbours of
neighbours tend to be neighbours; the lists improve until a round changes little.  A list
that is full of links is saturated and may grow.  A sample of vectors compared with all
others audits the recall, and the search goes on while links are missing.

Links join vectors to components.  A list full of close links has no room for those that lead
to another component, so large components that lie near each other are compared as a whole.
Inside a component all vectors are compared too, which completes the links.  Both go by blocks
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.llm.components import connected_components
from tagflow.sources.workspace import materialize

LIST_SIZE = 10
SATURATED_SIZE = 30
TABLES = 6
SIGN_BITS = 48
# Sorted neighbours compared to make the first lists.
STRETCH = 64
MAX_ROUNDS = 8
SMALL_GAIN = 0.002
AUDITED = 400
WANTED_RECALL = 0.99
BLOCK = 512

EDGE = "u long, v long, sim double"


def node_of(label: Column, vector: Column) -> Column:
    """A key for all rows with this label and vector; null if the vector can't link."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.abs(x).cast("double"))
    return F.when(label.isNotNull() & usable & (length > 0), F.xxhash64(label, vector))


def _units(vectors: list) -> np.ndarray:
    """Vectors scaled to length 1, in double precision; shorter ones are filled with zeros."""
    sizes = [len(v) for v in vectors]
    rows = np.zeros((len(vectors), max(sizes, default=0)))
    for row, v in zip(rows, vectors):
        row[: len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best(nodes: np.ndarray, sims: np.ndarray, floors: np.ndarray, most: int) -> pd.DataFrame:
    """For each node its best partners in a square of similarities that beat its floor."""
    np.fill_diagonal(sims, -2)
    most = min(most, len(nodes) - 1)
    top = np.argpartition(-sims, most - 1, axis=1)[:, :most] if most > 0 else np.empty((len(nodes), 0), dtype=int)
    found = np.take_along_axis(sims, top, axis=1)
    rows, places = np.nonzero(found > floors[:, None])
    return pd.DataFrame({"u": nodes[rows], "v": nodes[top[rows, places]], "sim": found[rows, places]})


def _first_lists(vectors: DataFrame) -> DataFrame:
    """Edges between vectors that sort next to each other by their hyperplane signs."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = _units(batch["vector"].tolist())
            planes = np.random.default_rng(11).standard_normal((units.shape[1], TABLES * SIGN_BITS))
            bits = (units @ planes > 0).reshape(len(batch), TABLES, SIGN_BITS)
            signs = bits @ (1 << np.arange(SIGN_BITS - 1, -1, -1, dtype=np.int64))
            for t in range(TABLES):
                yield batch.assign(turn=t, signs=signs[:, t])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            rows = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
            units, nodes = _units(rows["vector"].tolist()), rows["node"].to_numpy()
            kind = rows.groupby(["turn", "kind"], sort=False).ngroup().to_numpy()
            for at in range(0, max(1, len(rows) - STRETCH // 2), STRETCH // 2):
                part = slice(at, at + STRETCH)
                sims = np.where(kind[part, None] == kind[None, part], units[part] @ units[part].T, -2.0)
                yield _best(nodes[part], sims, np.full(len(sims), -1.0), LIST_SIZE // 2)
            carried = rows.tail(STRETCH // 2)

    signed = vectors.mapInPandas(sign, "node long, kind string, vector array<float>, turn int, signs long")
    order = ["turn", "kind", "signs", "node"]
    return materialize(signed).repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compare, EDGE)


def _keep_best(edges: DataFrame, threshold: float) -> DataFrame:
    """The lists: each node's best neighbours, more of them where all are links."""
    best = Window.partitionBy("u").orderBy(F.desc("sim"), "v")
    ranked = edges.groupBy("u", "v").agg(F.max("sim").alias("sim")).withColumn("place", F.row_number().over(best))
    room = F.when(F.col("sim") >= threshold, SATURATED_SIZE).otherwise(LIST_SIZE)
    return ranked.where(F.col("place") <= room).select("u", "v", "sim")


def _round(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compare all that share a neighbour: edges better than the worst of a list."""
    turned = lists.select(F.col("v").alias("u"), F.col("u").alias("v"))
    some = Window.partitionBy("u").orderBy(F.xxhash64("u", "v"))
    back = turned.withColumn("place", F.row_number().over(some)).where(F.col("place") <= LIST_SIZE).drop("place")
    around = lists.select("u", "v").union(back).union(lists.select("u", F.col("u").alias("v"))).distinct()
    floors = lists.groupBy(F.col("u").alias("node")).agg(
        F.when(F.count("*") >= LIST_SIZE, F.min("sim")).otherwise(-1.0).alias("floor")
    )
    members = vectors.join(floors, "node").select(F.col("node").alias("v"), "vector", "floor")
    groups = around.join(members, "v").groupBy("u").agg(F.collect_list(F.struct("v", "vector", "floor")).alias("near"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            nodes, floors, units, ends = _flat(near, "v", "floor")
            found = [
                _best(nodes[a:b], units[a:b] @ units[a:b].T, floors[a:b], LIST_SIZE) for a, b in zip(ends, ends[1:]) if b > a + 1
            ]
            if found:
                yield pa.RecordBatch.from_pandas(pd.concat(found, ignore_index=True), preserve_index=False)

    return groups.select("near").mapInArrow(compare, EDGE)


def _flat(lists: pa.ListArray, name: str, number: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Two fields and the unit vectors of all members, and where each list ends."""
    members = lists.flatten()
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).tolist()
    vectors = members.field("vector")
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == sizes[0]).all():
        rows = values.reshape(len(sizes), -1)
    else:
        rows = np.split(values, np.cumsum(sizes)[:-1])
    return members.field(name).to_numpy(), members.field(number).to_numpy(), _units(list(rows)), ends


def _near_components(large: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: pairs of components that may hold a link, by the triangle inequality of angles.

    The vector whose node names a component stands for it, with the largest angle from there
    to a member.
    """
    middles = large.where("node = component").select("component", "kind", F.col("vector").alias("middle"))

    def angles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = _units([*batch["vector"], *batch["middle"]])
            sims = (units[: len(batch)] * units[len(batch) :]).sum(axis=1)
            yield pd.DataFrame({"component": batch["component"], "reach": np.arccos(np.clip(sims, -1, 1))})

    measured = large.select("component", "vector").join(middles.drop("kind"), "component")
    reach = measured.mapInPandas(angles, "component long, reach double").groupBy("component").agg(F.max("reach").alias("reach"))
    sizes = middles.groupBy("kind").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = middles.join(reach, "component").join(sizes, "kind").withColumn("part", F.pmod(F.xxhash64("component"), F.col("parts")))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    groups = meeting.groupBy("kind", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).agg(
        F.collect_list(F.struct("component", F.col("middle").alias("vector"), "reach")).alias("near")
    )
    # Angles are rounded, which must not lose a pair.
    widest = np.arccos(threshold) + 1e-6

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, reach, units, ends = _flat(batch.column("near"), "component", "reach")
            for a, b in zip(ends, ends[1:]):
                apart = np.arccos(np.clip(units[a:b] @ units[a:b].T, -1, 1))
                close = (apart <= reach[a:b, None] + reach[None, a:b] + widest) & (nodes[a:b, None] < nodes[None, a:b])
                rows, columns = np.nonzero(close)
                yield pa.RecordBatch.from_pydict({"a": nodes[a:b][rows], "b": nodes[a:b][columns]})

    return groups.select("near").mapInArrow(compare, "a long, b long").distinct()


def _bridges(members: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: links between components whose members may have lists full of links.

    Only components with more members than a list has places are compared: a shorter list
    of links has room for all others.  Any two of them get a link per pair of blocks at most.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") > LIST_SIZE)
    parts = sizes.select("component", F.ceil(F.col("size") / BLOCK).alias("parts"))
    large = materialize(members.join(parts, "component"))
    pairs = materialize(_near_components(large, threshold))
    sides = pairs.select("a", "b", F.col("a").alias("component"), F.col("b").alias("facing")).union(
        pairs.select("a", "b", F.col("b").alias("component"), F.col("a").alias("facing"))
    )
    faced = sides.join(parts.withColumnsRenamed({"component": "facing", "parts": "facing_parts"}), "facing")
    meeting = (
        large.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
        .join(faced, "component")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("facing_parts") - 1)))
        .withColumn("left", F.col("component") == F.col("a"))
    )
    i, j = F.when(F.col("left"), F.col("part")).otherwise(F.col("other")), F.when(F.col("left"), F.col("other")).otherwise(F.col("part"))
    groups = meeting.groupBy("a", "b", i.alias("i"), j.alias("j")).agg(
        F.collect_list(F.struct("node", "vector", F.col("left").cast("int").alias("left"))).alias("near")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, left, units, ends = _flat(batch.column("near"), "node", "left")
            found = []
            for start, end in zip(ends, ends[1:]):
                ours, theirs = start + np.flatnonzero(left[start:end] == 1), start + np.flatnonzero(left[start:end] == 0)
                rows, columns = np.nonzero(units[ours] @ units[theirs].T >= threshold)
                found += [(nodes[ours[r]], nodes[theirs[c]]) for r, c in zip(rows[:1], columns[:1])]
            a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return groups.select("near").mapInArrow(compare, "a long, b long")


def _links_inside(members: DataFrame, threshold: float) -> DataFrame:
    """``node, others``: rows linked to each node, from all pairs within its component.

    A component is dealt into parts of about ``BLOCK`` vectors, and each two parts meet in
    one group, so no group grows with its component.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    groups = meeting.groupBy("component", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")).agg(
        F.collect_list(F.struct("node", "vector", "n", "part")).alias("near")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            nodes, n, units, ends = _flat(near, "node", "n")
            parts = near.flatten().field("part").to_numpy()
            apart = (batch.column("a").to_numpy() != batch.column("b").to_numpy()).tolist()
            others = np.zeros(len(nodes), dtype=np.int64)
            for a, b, two in zip(ends, ends[1:], apart):
                linked = units[a:b] @ units[a:b].T >= threshold
                np.fill_diagonal(linked, False)
                if two:
                    linked &= parts[a:b, None] != parts[None, a:b]
                others[a:b] = linked @ n[a:b]
            yield pa.RecordBatch.from_pydict({"node": nodes, "others": others})

    counted = groups.select("a", "b", "near").mapInArrow(count, "node long, others long")
    return counted.groupBy("node").agg(F.sum("others").alias("others"))


def audit(vectors: DataFrame, counted: DataFrame, threshold: float) -> float:
    """Share of the links of a bounded sample of vectors that the search found."""
    sample = vectors.orderBy(F.xxhash64("node")).limit(AUDITED).toPandas()
    if sample.empty:
        return 1.0

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = _units([*sample["vector"], *batch["vector"]])
            same = (sample["kind"].to_numpy()[:, None] == batch["kind"].to_numpy()) & (
                sample["node"].to_numpy()[:, None] != batch["node"].to_numpy()
            )
            linked = (units[: len(sample)] @ units[len(sample) :].T >= threshold) & same
            yield pd.DataFrame({"node": sample["node"], "truth": linked @ batch["n"].to_numpy()})

    truth = vectors.mapInPandas(compare, "node long, truth long").groupBy("node").agg(F.sum("truth").alias("truth"))
    total, found = (
        truth.join(counted, "node", "left")
        .agg(F.sum("truth"), F.sum(F.coalesce("others", F.lit(0))))
        .first()
    )
    return found / total if total else 1.0


def near_duplicates(table: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Rows link when their labels are equal and the cosine is at least ``threshold``.
    ``n_links`` counts the rows linked to a row, ``component_id`` is the smallest id
    reachable, and ``kept`` marks the row that has it.  Rows without a label, and vectors
    that are null, zero or hold a null or non-finite number, link with nothing.  Equal
    vectors are searched once.  A null id never is the smallest, unless it is alone.  If the
    search still misses links of a sample after its last round, an error says so.
    """
    rows = table.select(
        F.col("vec_id").cast("long"),
        node_of(F.col("label"), F.col("embedding")).alias("node"),
        F.concat_ws(":", "label", F.size("embedding")).alias("kind"),
        F.col("embedding").cast("array<float>").alias("vector"),
    )
    vectors = materialize(
        rows.where("node is not null").groupBy("node").agg(
            F.first("kind").alias("kind"), F.first("vector").alias("vector"), F.count("*").alias("n")
        )
    )
    lists = materialize(_keep_best(_first_lists(vectors.select("node", "kind", "vector")), threshold))
    reached = lists.agg(F.coalesce(F.sum(F.col("sim") + 1), F.lit(0.0))).first()[0]
    for turn in range(MAX_ROUNDS):
        lists = materialize(_keep_best(lists.union(_round(lists, vectors)), threshold))
        before, reached = reached, lists.agg(F.coalesce(F.sum(F.col("sim") + 1), F.lit(0.0))).first()[0]
        if reached - before > SMALL_GAIN * before and turn + 1 < MAX_ROUNDS:
            continue
        links = lists.where(F.col("sim") >= threshold).select(F.col("u").alias("a"), F.col("v").alias("b"))
        groups = materialize(connected_components(links))
        # Each component is a star around the node that names it, to which the bridges are added.
        stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = materialize(connected_components(stars.union(_bridges(vectors.join(groups, "node"), threshold))))
        counted = materialize(_links_inside(vectors.join(groups, "node"), threshold))
        recall = audit(vectors, counted, threshold)
        if recall >= WANTED_RECALL:
            break
    else:
        raise RuntimeError(f"the search found only {recall:.1%} of the links of a sample after {MAX_ROUNDS} rounds")
    placed = rows.drop("kind", "vector").join(groups, "node", "left").join(counted, "node", "left").join(
        vectors.select("node", "n"), "node", "left"
    )
    group = F.coalesce("component", "node")
    lowest = placed.where("node is not null").groupBy(group.alias("group")).agg(F.min("vec_id").alias("low"))
    final = placed.withColumn("group", group).join(lowest, "group", "left")
    component = F.coalesce("low", "vec_id")
    return final.select(
        "vec_id",
        (F.coalesce("others", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
