"""Columns that only travel along, packed out of an operator's way.

An operator may name its own columns freely if the others lie in one struct meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OTHERS = "_others"


def pack(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used``, and all others in one struct."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, *([F.struct(*others).alias(_OTHERS)] if others else []))


def unpack(found: DataFrame, columns: list[str], *used: str, new: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``columns`` again, in their order, and then ``new`` ones that the operator added.

    A column of ``new`` replaces one that travelled along under its name.
    """
    back = [(F.col(c) if c in used else F.col(_OTHERS)[c]).alias(c) for c in columns if c not in new]
    return found.select(*back, *new)
