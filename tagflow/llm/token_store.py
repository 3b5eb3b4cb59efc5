"""A token store: ids of all documents in order, as bit-plane or byte-plane blocks.

The ids of the documents, one after another, are cut into blocks.  A block is transposed, so
that all first bytes (or bits) stand together, then all second ones, and so on; each plane is
compressed with zstandard.  High planes hold hardly anything and shrink to almost nothing.

Two Parquet tables hold the store, so it can live wherever Spark can write: ``blocks`` has
the planes and the documents that begin in each block, ``index`` the position of every
block's first id in the whole store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.llm.subwords import encoder, tokenizer_json

BLOCK_IDS = 1 << 16
END_ID = 2
# A shard ends with the document that reaches this size; shards are read in one piece.
SHARD_IDS = 1 << 22

BLOCKS = (
    "part int, shard int, block int, n_ids int, planes array<binary>, "
    "doc_ids array<long>, doc_starts array<long>"
)


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of unsigned 32-bit ids: 4 of bytes, or 32 of bits."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        planes = [np.packbits(rows[:, k], bitorder="little") for k in range(32)]
    else:
        planes = [np.ascontiguousarray(rows[:, k]) for k in range(4)]
    pack = zstandard.ZstdCompressor(level=3)
    return [pack.compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block, from as many planes as ``to_planes`` made."""
    unpack = zstandard.ZstdDecompressor()
    found = [np.frombuffer(unpack.decompress(p), dtype=np.uint8) for p in planes]
    if len(found) == 4:
        return np.stack(found, axis=1).reshape(-1).view("<u4")
    rows = np.stack([np.unpackbits(p, count=n_ids, bitorder="little") for p in found], axis=1)
    return np.packbits(rows, axis=1, bitorder="little").reshape(-1).view("<u4")


def _blocks(batches: Iterator[pd.DataFrame], definition: str, end_id: int, bits: bool) -> Iterator[pd.DataFrame]:
    subwords = encoder(definition)
    part, shard, block, position = TaskContext.get().partitionId(), 0, 0, 0
    waiting, n_waiting, names, starts = [], 0, [], []

    def flush(everything: bool) -> Iterator[pd.DataFrame]:
        nonlocal waiting, n_waiting, names, starts, block
        ids = np.concatenate(waiting or [np.empty(0, np.uint32)])
        size = len(ids) if everything else len(ids) // BLOCK_IDS * BLOCK_IDS
        first = position - len(ids)
        rows = []
        for at in range(0, size, BLOCK_IDS):
            own = ids[at : min(at + BLOCK_IDS, size)]
            count = int(np.searchsorted(starts, first + at + len(own)))
            rows.append((part, shard, block, len(own), to_planes(own, bits), names[:count], starts[:count]))
            names, starts, block = names[count:], starts[count:], block + 1
        waiting, n_waiting = [ids[size:]], len(ids) - size
        if rows:
            yield pd.DataFrame(rows, columns=["part", "shard", "block", "n_ids", "planes", "doc_ids", "doc_starts"])

    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"], subwords.encode_all(batch["text"])):
            own = np.append(ids, np.uint32(end_id))
            names.append(None if pd.isna(doc_id) else int(doc_id))
            starts.append(position)
            waiting.append(own)
            position += len(own)
            n_waiting += len(own)
            if position >= SHARD_IDS:
                yield from flush(everything=True)
                shard, block, position = shard + 1, 0, 0
            elif n_waiting >= BLOCK_IDS:
                yield from flush(everything=False)
    yield from flush(everything=True)


def write_store(
    docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID, bits: bool = False
) -> None:
    """Write the ids of ``doc_id, text`` to a new store at ``path``, in ascending id order.

    Every document ends with ``end_id``; a null text is empty.  Null ids come first, and
    rows with equal ids lie next to each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInPandas(lambda b: _blocks(b, definition.value, end_id, bits), BLOCKS).write.parquet(f"{path}/blocks")
    # One short row per shard is ranked over the whole store, and one per block in its shard.
    sizes = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").select("part", "shard", "block", "n_ids")
    shards = sizes.groupBy("part", "shard").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part", "shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("part", "shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    index = sizes.join(firsts, ["part", "shard"]).select(
        "part",
        "shard",
        "block",
        "shard_start",
        (F.col("shard_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("first_id"),
    )
    index.write.parquet(f"{path}/index")


def _documents(blocks: pd.DataFrame) -> pd.DataFrame:
    """Documents of one shard: their place in the store, length and checksum."""
    rows: list[list] = []
    at = 0
    for b in blocks.sort_values("block").itertuples():
        ids = from_planes(list(b.planes), b.n_ids)
        # What stands before the first document that begins here belongs to the last one.
        begun = [None, *((doc, start) for doc, start in zip(b.doc_ids, b.doc_starts))]
        for new, own in zip(begun, np.split(ids, [int(start) - at for start in b.doc_starts])):
            if new:
                rows.append([None if pd.isna(new[0]) else int(new[0]), int(b.shard_start + new[1]), 0, 0])
            if len(own):
                rows[-1][2] += len(own)
                rows[-1][3] = zlib.crc32(own.tobytes(), rows[-1][3])
        at += b.n_ids
    return pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from a store's files.

    ``start`` counts the ids of all documents before it; the checksum is over its ids as
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    index = spark.read.parquet(f"{path}/index").drop("first_id")
    return (
        blocks.join(index, ["part", "shard", "block"])
        .groupBy("part", "shard")
        .applyInPandas(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )
