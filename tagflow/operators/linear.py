"""Linear models over one-hot rows: full-batch gradient descent and exact least squares.

The trainer reproduces MLlib's full-batch SGD (``miniBatchFraction = 1``, no
regularisation, no feature scaling): weights start at 0 (an intercept, when present,
is a constant last feature whose weight starts at 1), step ``t`` is
``w <- w - (step / sqrt(t)) * (X'X w - X'y) / n``, and from ``t = 2`` it stops once
``||w_new - w|| < tol * max(||w_new||, 1)``.

For one-hot rows ``X'X`` is a table of co-occurrence counts and ``X'y`` a table of label
sums, so all work that grows with the data is one Spark aggregation over pairs of active
positions (``gram``).  The iterations then run on the pairs that occur, never on a full
square matrix, so one method serves vocabularies of every size.  Label sums are taken as
decimals, so they do not depend on partitioning or row order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.operators.encoding import Vocabulary, constant

TOLERANCE = 0.001
_EXACT = "decimal(38,18)"


@dataclass
class Gram:
    """Sufficient statistics of a one-hot design: counts of terms and of pairs, label sums, row count.

    ``X'X`` is symmetric, so each pair of different terms that occurs is held once, and the
    diagonal by itself.
    """

    own: np.ndarray  # how often each term occurs
    first: np.ndarray  # pairs of terms that occur together, the lower position first
    second: np.ndarray
    together: np.ndarray  # how often they do
    xty: np.ndarray  # label sum of each term
    n: int
    sum_y: float

    def times(self, w: np.ndarray) -> np.ndarray:
        """``X'X w``."""
        d = len(w)
        upper = np.bincount(self.first, weights=self.together * w[self.second], minlength=d)
        return self.own * w + upper + np.bincount(self.second, weights=self.together * w[self.first], minlength=d)

    def with_intercept(self) -> Gram:
        """The design with a constant last column, which occurs with every term."""
        d = len(self.xty)
        return Gram(
            np.append(self.own, self.n),
            np.concatenate([self.first, np.arange(d, dtype=np.int32)]),
            np.concatenate([self.second, np.full(d, d, dtype=np.int32)]),
            np.concatenate([self.together, self.own]),
            np.append(self.xty, self.sum_y),
            self.n,
            self.sum_y,
        )

    def plus(self, other: Gram) -> Gram:
        """The statistics of both sets of rows."""
        d = np.int64(len(self.own))
        pairs = np.concatenate([self.first * d + self.second, other.first * d + other.second])
        pairs, at = np.unique(pairs, return_inverse=True)
        return Gram(
            self.own + other.own,
            (pairs // d).astype(np.int32),
            (pairs % d).astype(np.int32),
            np.bincount(at, weights=np.concatenate([self.together, other.together]), minlength=len(pairs)),
            self.xty + other.xty,
            self.n + other.n,
            self.sum_y + other.sum_y,
        )


def _gram_rows(encoded: DataFrame, label: str, by: list[str]) -> DataFrame:
    """Counts of every pair of active positions ``i <= j``, with the label sum where they are equal.

    The pair -1, -1 stands for the row itself.  Positions rise within ``active``.
    """
    act = F.col("active")
    pairs = F.flatten(
        F.transform(
            act, lambda i, k: F.transform(F.slice(act, k + 1, F.size(act)), lambda j: F.struct(i.alias("i"), j.alias("j")))
        )
    )
    total = F.array(F.struct(F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    rows = encoded.select(*by, F.col(label).cast(_EXACT).alias("y"), F.explode(F.concat(pairs, total)).alias("k"))
    return rows.groupBy(*by, "k.i", "k.j").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.coalesce(F.sum(F.when(F.col("k.i") == F.col("k.j"), F.col("y"))).cast("double"), F.lit(0.0)).alias("sum_y"),
    )


def _assemble(found: pa.Table, d: int) -> Gram:
    i, j, count, sum_y = (found.column(c).to_numpy() for c in ("i", "j", "cnt", "sum_y"))
    pair = np.flatnonzero(i < j)
    # One order for all runs, so that sums come out the same.
    pair = pair[np.lexsort((j[pair], i[pair]))]
    term, total = np.flatnonzero((i == j) & (i >= 0)), np.flatnonzero(i < 0)
    own, xty = np.zeros(d), np.zeros(d)
    own[i[term]], xty[i[term]] = count[term], sum_y[term]
    together = count[pair].astype(np.float64)
    return Gram(own, i[pair], j[pair], together, xty, int(count[total].sum()), float(sum_y[total].sum()))


def gram(encoded: DataFrame, d: int, label: str = "label") -> Gram:
    """``X'X``, ``X'y``, ``n`` and ``sum y`` of rows with ``active`` positions, in one aggregation."""
    return _assemble(_gram_rows(encoded, label, []).toArrow(), d)


def grams_by(encoded: DataFrame, d: int, key: str, keys: list, label: str = "label") -> dict:
    """One Gram for each of ``keys`` (for example holdout repeats), in one aggregation."""
    found = _gram_rows(encoded, label, [key]).toArrow()
    return {k: _assemble(found.filter(pc.equal(found.column(key), k)), d) for k in keys}


def earlier_grams(encoded: DataFrame, d: int, key: str, label: str = "label") -> dict:
    """For each value of ``key`` but the smallest, the Gram of all rows with a smaller value."""
    found = _gram_rows(encoded, label, [key]).toArrow()
    total, grams = None, {}
    for value in sorted(pc.unique(found.column(key)).to_pylist()):
        own = _assemble(found.filter(pc.equal(found.column(key), value)), d)
        if total is not None:
            grams[value] = total
        total = total.plus(own) if total else own
    return grams


def descend(g: Gram, iterations: int, step: float, w0: np.ndarray, tol: float = TOLERANCE) -> np.ndarray:
    """Full-batch gradient descent on the Gram statistics."""
    w = w0.astype(float).copy()
    if g.n == 0:
        return w
    for t in range(1, iterations + 1):
        grad = (g.times(w) - g.xty) / g.n
        w_new = w - (step / math.sqrt(t)) * grad
        if t >= 2 and np.linalg.norm(w_new - w) < tol * max(np.linalg.norm(w_new), 1.0):
            return w_new
        w = w_new
    return w


@dataclass
class LinearModel:
    """Weights over a vocabulary, an optional intercept, and how the label was transformed."""

    vocab: Vocabulary
    weights: list[float]
    intercept: float = 0.0
    has_intercept: bool = False
    label_transform: str = "none"
    label_mean: float | None = None
    label_std: float | None = None
    settings: dict = field(default_factory=dict)

    def score(self, active: Column | str = "active") -> Column:
        a = F.col(active) if isinstance(active, str) else active
        return score_active(a, self.weights, self.intercept)

    def predict(self, score: Column) -> Column:
        return untransform(score, self.label_transform, self.label_mean, self.label_std)

    def terms(self) -> list[tuple[str, str | None, int, float]]:
        rows = [(f, v, pos, float(self.weights[pos])) for f, v, _, pos in sorted(self.vocab.entries, key=lambda e: e[3])]
        if self.has_intercept:
            rows.append(("intercept", None, None, float(self.intercept)))
        return rows

    def weights_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(self.terms(), "field string, value string, pos int, weight double")


def score_active(active: Column, weights: list[float], intercept: float = 0.0) -> Column:
    """intercept + the weights at the active positions, summed in field order."""
    warr = constant([float(w) for w in weights], "array<double>")
    return F.aggregate(active, F.lit(float(intercept)), lambda acc, p: acc + F.element_at(warr, p + 1))


def untransform(score: Column, transform: str, mean: float | None = None, std: float | None = None) -> Column:
    """Undo a label transform: ``none``, ``zscore`` (score * std + mean) or ``log10`` (10^score)."""
    if transform == "none":
        return score
    if transform == "zscore":
        return score * F.lit(std) + F.lit(mean)
    if transform == "log10":
        return F.pow(F.lit(10.0), score)
    raise ValueError(f"unknown label transform {transform!r}")


def fit_linear(
    encoded: DataFrame,
    vocab: Vocabulary,
    label: str = "label",
    iterations: int = 100,
    step: float = 0.25,
    intercept: bool = False,
    tol: float = TOLERANCE,
    gram_stats: Gram | None = None,
) -> LinearModel:
    """Fit by full-batch gradient descent on rows carrying ``active`` and ``label``."""
    d = vocab.size
    g = gram_stats or gram(encoded, d, label)
    if intercept:
        w = descend(g.with_intercept(), iterations, step, np.append(np.zeros(d), 1.0), tol)
    else:
        w = descend(g, iterations, step, np.zeros(d), tol)
    b0 = float(w[d]) if intercept else 0.0
    settings = {"iterations": iterations, "step": step, "tolerance": tol}
    return LinearModel(vocab, [float(x) for x in w[:d]], b0, intercept, settings=settings)


def solve(g: Gram, tol: float = 1e-14) -> np.ndarray:
    """Solve the normal equations by conjugate gradients, scaled by how often each term occurs."""
    w, left = np.zeros(len(g.xty)), g.xty.copy()
    scale = 1 / np.maximum(g.own, 1)
    towards = scale * left
    size = left @ towards
    goal = tol**2 * size
    for _ in range(10 * len(w)):
        if size <= goal:
            break
        ahead = g.times(towards)
        step = size / (towards @ ahead)
        w += step * towards
        left -= step * ahead
        before, size = size, left @ (scale * left)
        towards = scale * left + size / before * towards
    return w


def fit_least_squares(encoded: DataFrame, vocab: Vocabulary, label: str = "label") -> LinearModel:
    """Exact least squares.

    The design is rank-deficient, so weights are not unique; the fitted values are.
    """
    w = solve(gram(encoded, vocab.size, label))
    return LinearModel(vocab, [float(x) for x in w], 0.0, False, settings={"solver": "ols"})
