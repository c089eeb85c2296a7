"""Composite flight identifiers ``AIRLINE-NUMBER-YYYYMMDD-DEP-ARR``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_part(key: Column | str, index: int, sep: str = "-") -> Column:
    """1-based part of a separated key; ``''`` when missing, NULL for a NULL key."""
    c = F.col(key) if isinstance(key, str) else key
    return F.split_part(c, F.lit(sep), F.lit(index))


def compact_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp written ``YYYYMMDD``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyyMMdd")


def all_equal_flag(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """1 when every pair is equal, otherwise 0; a NULL on either side gives 0."""
    cond = None
    for a, b in pairs:
        eq = a == b
        cond = eq if cond is None else (cond & eq)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")
