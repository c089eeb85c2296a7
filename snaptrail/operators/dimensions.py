"""Attach dimension labels to fact rows.

Dimensions are broadcast only after their row count is checked against a
limit; a larger dimension is joined with an ordinary shuffle join.  Unmatched
fact rows are kept, and a key listed twice in the dimension gives two rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def small_enough_to_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops counting after ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def enrich(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Sequence[tuple[str, str]],
    limit: int = BROADCAST_ROW_LIMIT,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join ``facts`` to ``dim`` on ``fact_key = dim_key``, adding ``(dim column, new name)`` pairs.

    ``broadcast`` skips the size check when the caller has already made it,
    as a job that joins the same dimension to every micro-batch does.
    """
    side = dim.select(
        F.col(dim_key).alias("__dim_key"), *[F.col(c).alias(n) for c, n in columns]
    )
    if broadcast is None:
        broadcast = small_enough_to_broadcast(side, limit)
    if broadcast:
        side = F.broadcast(side)
    joined = facts.join(side, facts[fact_key] == side["__dim_key"], "left")
    return joined.drop("__dim_key")
