"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are put on an integer grid, so their scatter matrix is a sum of whole numbers that is
the same in any order of the rows.  Spark adds it up, and its tasks compute the characteristic
polynomial (one prime each) and the components (one root each) exactly, see
``tagflow.llm.exact_eigen``.  Only the matrix, whose size depends on the dimensions alone,
reaches the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import exact_eigen

GRID = 64
OFFSET = 1_000_000

# Grid values are split into digits of this many bits; sums of their products over
# ``ROWS_TOGETHER`` vectors are exact in double precision.
DIGIT_BITS = 20
ROWS_TOGETHER = 1 << 12
# Largest absolute grid value; vectors beyond it cannot be placed on the grid.
LARGEST = 1 << 52


class Whitening(NamedTuple):
    """A fitted whitening: grid sums, and the components in columns with their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector can be whitened, with it as doubles in ``vector_col``.

    A vector goes if it is null or empty, holds a null, non-finite or huge entry (2**46 or
    more), or has another length than most (of equally frequent lengths the shortest counts).
    """
    values = F.col(vector_col).cast("array<double>")
    fine = F.forall(values, lambda x: F.coalesce(F.abs(x) * GRID < LARGEST, F.lit(False)) & ~F.isnan(x))
    sound = vectors.withColumn(vector_col, values).where(fine & (F.size(vector_col) > 0))
    lengths = sound.groupBy(F.size(vector_col).alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    return sound.where(F.size(vector_col) == (common["length"] if common else 0))


def _on_grid(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), dtype=np.float64)
    return np.floor(flat * GRID).astype(np.int64).reshape(len(vectors), -1)


def _digits(grid: np.ndarray) -> list[np.ndarray]:
    """``grid`` as digits, the lowest first; the highest one carries the sign."""
    digits = []
    while True:
        rest = grid >> DIGIT_BITS
        if not ((grid < 1 << DIGIT_BITS) & (grid >= -1 << DIGIT_BITS)).all():
            digits.append((grid - (rest << DIGIT_BITS)).astype(np.float64))
            grid = rest
            continue
        return [*digits, grid.astype(np.float64)]


def scatter(vectors: DataFrame, vector_col: str = "embedding") -> tuple[int, list[int], list[list[int]]]:
    """Row count, sums per dimension and sums of products of the grid values, all exact."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The ones in front make the sums and the row count products too.
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_TOGETHER):
                grid = _on_grid(batch.column(0).slice(at, ROWS_TOGETHER))
                digits = _digits(np.hstack([np.ones((len(grid), 1), dtype=np.int64), grid]))
                for a, left in enumerate(digits):
                    for b, right in enumerate(digits):
                        products = (left.T @ right).astype(np.int64).astype(object)
                        totals[a + b] = totals.get(a + b, 0) + products
        for power, total in totals.items():
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(i), power), pa.int32()),
                    pa.array(i, pa.int32()),
                    pa.array(j, pa.int32()),
                    pa.array([Decimal(x) for x in total[i, j]], pa.decimal128(38, 0)),
                ],
                names=["power", "i", "j", "total"],
            )

    parts = vectors.select(vector_col).mapInArrow(add_up, "power int, i int, j int, total decimal(38, 0)")
    found = parts.groupBy("power", "i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((r["j"] for r in found), default=0) + 1
    whole = [[0] * size for _ in range(size)]
    for r in found:
        whole[r["i"]][r["j"]] += int(r["total"]) << (DIGIT_BITS * r["power"])
    for i in range(size):
        for j in range(i):
            whole[i][j] = whole[j][i]
    return whole[0][0], whole[0][1:], [row[1:] for row in whole[1:]]


def _spread(spark: SparkSession, items: int) -> DataFrame:
    """The numbers below ``items``, dealt over the cluster's cores."""
    return spark.range(0, items, 1, max(1, min(items, spark.sparkContext.defaultParallelism)))


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening:
    """Principal components of the grid values of all ``usable`` vectors, by falling variance.

    There are fewer than asked for if the vectors vary in fewer directions, and none without rows.
    """
    spark = vectors.sparkSession
    n, sums, products = scatter(vectors, vector_col)
    size = range(len(sums))
    # n * n times the covariance, still in whole numbers.
    matrix = [[n * products[i][j] - sums[i] * sums[j] for j in size] for i in size]
    trace = sum(matrix[i][i] for i in size)
    if not trace:
        return Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0), 0.0)
    primes = exact_eigen.primes_for(matrix)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in batch["id"]:
                yield pd.DataFrame({"p": [primes[k]], "rest": [exact_eigen.polynomial_modulo(matrix, primes[k])]})

    found = _spread(spark, len(primes)).mapInPandas(residues, "p long, rest array<long>").collect()
    polynomial = exact_eigen.join_residues({r["p"]: r["rest"] for r in found})

    def roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in batch["id"]:
                root = exact_eigen.find_root(polynomial, int(k) + 1)
                if root:
                    # Equal roots span a space; each takes its own vector of the same basis.
                    vector = exact_eigen.eigenvectors(matrix, root)[int(k) - root.larger]
                    yield pd.DataFrame({"k": [k], "root": [json.dumps(root)], "vector": [vector]})

    wanted = min(components, len(sums))
    rows = _spread(spark, wanted).mapInPandas(roots, "k long, root string, vector array<double>").collect()
    rows.sort(key=lambda r: r["k"])
    values = [exact_eigen.Root(*json.loads(r["root"])) for r in rows]
    return Whitening(
        n,
        sums,
        np.array([r["vector"] for r in rows]).T,
        np.array([root.units / (n * n << root.scale) for root in values]),
        trace / (n * n),
    )


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` (``usable`` ones) with a struct column ``whitening``.

    Its fields are ``deviation``, the squared distance of the grid values times ``n`` from their
    sums (null where it exceeds a long), and ``whitened``, one value per component.  A column of
    that name is replaced; others pass through.
    """
    n, sums = fitted.n, fitted.sums
    scale = fitted.components / np.sqrt(fitted.variances)

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            grid = _on_grid(batch) if len(batch) else np.empty((0, len(sums)), dtype=np.int64)
            reach = max(1, int(np.abs(grid).max(initial=0))) * n + max(map(abs, sums), default=0)
            exact = np.int64 if len(sums) * reach * reach < 1 << 63 else object
            away = grid.astype(exact) * n - np.array(sums, dtype=exact)
            squares = (away * away).sum(axis=1)
            whitened = (away / n).astype(np.float64) @ scale
            steps = np.arange(len(grid) + 1, dtype=np.int32) * scale.shape[1]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([int(x) if x < 1 << 63 else None for x in squares], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(steps), pa.array(whitened.ravel())),
                ],
                names=["deviation", "whitened"],
            )

    return vectors.withColumn("whitening", project(vector_col))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``whitening.whitened`` and the identity."""
    if not components:
        return 0.0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            values = np.asarray(batch.column(0).flatten()).reshape(-1, components)
            values = np.hstack([np.ones((len(values), 1)), values])
            total += values.T @ values
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], names=["i", "j", "total"]
        )

    parts = whitened.select("whitening.whitened").mapInArrow(add_up, "i int, j int, total double")
    total = np.zeros((components + 1, components + 1))
    for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[r["i"], r["j"]] = r["total"]
    means = total[0, 1:] / total[0, 0]
    covariance = total[1:, 1:] / total[0, 0] - np.outer(means, means)
    return float(np.abs(covariance - np.eye(components)).max())
