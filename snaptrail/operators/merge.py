"""Merging a new delivery of snapshots into stored history and latest state.

Stored tables can be far larger than a delivery, so each operator first
narrows the stored side to the keys the delivery touches.  The delivery's
distinct keys are broadcast when their number is checked to be small, and
joined with an ordinary shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.functions.order import order_key, tiebreak_columns
from snaptrail.operators.dimensions import small_enough_to_broadcast
from snaptrail.operators.latest import latest_per_key

KEY_BROADCAST_ROWS = 5_000_000


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for a, b in pairs:
        eq = left[a].eqNullSafe(right[b])
        cond = eq if cond is None else (cond & eq)
    return cond


def touched(stored: DataFrame, delivery: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key (NULL matching NULL) occurs in the delivery."""
    keys = delivery.select(F.col(key).alias("__tk")).distinct()
    if small_enough_to_broadcast(keys, KEY_BROADCAST_ROWS):
        keys = F.broadcast(keys)
    return stored.join(keys, stored[key].eqNullSafe(keys["__tk"]), "left_semi")


def new_distinct_rows(stored: DataFrame, delivery: DataFrame, key: str) -> DataFrame:
    """Distinct delivery rows that equal no stored row (all columns, NULL equal to NULL)."""
    cols = stored.columns
    fresh = delivery.select(*cols).dropDuplicates()
    near = touched(stored, fresh, key).select(*[F.col(c).alias(f"__s_{c}") for c in cols]).dropDuplicates()
    cond = _null_safe_on(fresh, near, [(c, f"__s_{c}") for c in cols])
    return fresh.join(near, cond, "left_anti")


def classify_delivery(
    stored: DataFrame, delivery: DataFrame, key: str, version: str, tiebreak: Sequence[str] | None = None
) -> DataFrame:
    """Each delivery row with ``row_class``: resent, new_flight, newer or stale (first that applies)."""
    cols = stored.columns
    ties = tiebreak_columns(stored, key, version) if tiebreak is None else list(tiebreak)
    grouped = delivery.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    near = touched(stored, grouped, key)
    near_rows = near.dropDuplicates().select(*[F.col(c).alias(f"__s_{c}") for c in cols]).withColumn(
        "__resent", F.lit(True)
    )
    with_resent = grouped.join(near_rows, _null_safe_on(grouped, near_rows, [(c, f"__s_{c}") for c in cols]), "left")
    with_resent = with_resent.select(*cols, "__copies", "__resent")
    ok = order_key(version, ties)
    stored_latest = latest_per_key(near, key, version, ties).select(
        F.col(key).alias("__lk"), ok.alias("__lok")
    )
    classed = with_resent.join(stored_latest, with_resent[key].eqNullSafe(stored_latest["__lk"]), "left")
    row_class = (
        F.when(F.col("__resent"), F.lit("resent"))
        .when(F.col("__lok").isNull(), F.lit("new_flight"))
        .when(ok > F.col("__lok"), F.lit("newer"))
        .otherwise(F.lit("stale"))
    )
    return classed.select(*cols, "__copies", row_class.alias("row_class"))


def upsert_latest(state: DataFrame, delivery: DataFrame, key: str, version: str) -> DataFrame:
    """Latest row per key over the stored state and the delivery; older rows change nothing.

    ``state`` has one row per key.  Those of keys that the delivery lacks stay as they are, without a shuffle.
    """
    fresh = delivery.select(*state.columns)
    keys = fresh.select(F.col(key).alias("__tk")).distinct()
    if small_enough_to_broadcast(keys, KEY_BROADCAST_ROWS):
        keys = F.broadcast(keys)
    same = state[key].eqNullSafe(keys["__tk"])
    merged = latest_per_key(state.join(keys, same, "left_semi").unionByName(fresh), key, version)
    return state.join(keys, same, "left_anti").unionByName(merged)


def state_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose new state differs from the old one, or that had none; with both versions' rows."""
    cols = old.columns
    o = old.select(*[F.col(c).alias(f"__o_{c}") for c in cols], F.lit(True).alias("__had"))
    joined = new.join(o, new[key].eqNullSafe(o[f"__o_{key}"]), "left")
    same = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"__o_{c}"))
        same = eq if same is None else (same & eq)
    return joined.where(F.col("__had").isNull() | ~same)
