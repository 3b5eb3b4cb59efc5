"""Per-row error measures between an actual value and a prediction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_error(actual: Column | str, pred: Column | str) -> Column:
    """(pred - actual)^2."""
    return F.pow(_col(pred) - _col(actual), 2)


def abs_error(actual: Column | str, pred: Column | str) -> Column:
    """|pred - actual|."""
    return F.abs(_col(pred) - _col(actual))


def squared_log_error(actual: Column | str, pred: Column | str) -> Column:
    """(ln(pred + 1) - ln(actual + 1))^2; null when either value is at or below -1."""
    a, p = _col(actual), _col(pred)
    return F.when((a > -1) & (p > -1), F.pow(F.log1p(p) - F.log1p(a), 2))


def pct_error(actual: Column | str, pred: Column | str, base: str = "actual") -> Column:
    """Relative error.

    ``base="actual"`` gives |1 - pred / actual| (null when actual is 0);
    ``base="prediction"`` gives |1 - actual / pred| (null when pred is 0).
    """
    a, p = _col(actual), _col(pred)
    if base == "actual":
        return F.abs(1 - F.try_divide(p, a))
    if base == "prediction":
        return F.abs(1 - F.try_divide(a, p))
    raise ValueError(f"base must be 'actual' or 'prediction', not {base!r}")
