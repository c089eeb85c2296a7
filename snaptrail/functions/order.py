"""History order of a keyed, versioned log.

A key's rows are ordered by the version ascending with NULL last, ties broken
by every other column in table order, each ascending with NULL last.  A NULL
version therefore sorts after every dated row and counts as the newest.  All
sorts and windows of the library take their NULL placement from here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tiebreak_columns(df: DataFrame, key: str, version: str) -> list[str]:
    """Columns other than the key and the version, in table order."""
    return [c for c in df.columns if c not in (key, version)]


def history_order(version: str, tiebreak: Sequence[str]) -> list[Column]:
    """Sort expressions for oldest first."""
    return [F.asc_nulls_last(c) for c in [version, *tiebreak]]


def newest_first(version: str, tiebreak: Sequence[str]) -> list[Column]:
    """Sort expressions for newest first: the exact reverse of history order."""
    return [F.desc_nulls_first(c) for c in [version, *tiebreak]]


def order_key(version: str, tiebreak: Sequence[str]) -> Column:
    """A struct that compares like history order.

    Each column becomes a pair (is NULL, value), so NULL sorts after any value.
    ``max`` of this struct is the latest row, ``min`` the first, and both are
    ordinary aggregates that Spark combines before the shuffle.
    """
    fields = []
    for i, c in enumerate([version, *tiebreak]):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)
