"""Operators over consecutive rows of a key's history.

All of them are built on :mod:`snaptrail.operators.neighbours`, so a key with
a huge history is processed in many tasks.  Hot keys arrive there as distinct
rows with a number of copies; a row with ``c`` copies stands for ``c``
consecutive equal rows, i.e. one pair with the row before it and ``c - 1``
pairs of equal rows.  The operators below account for that explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.order import order_key, tiebreak_columns
from snaptrail.functions.timeparts import micros_between
from snaptrail.operators.neighbours import (
    COPIES,
    PIECE,
    expand_copies,
    split_history,
    with_neighbours,
)

WEIGHT = "__w"


def version_gap_pairs(
    df: DataFrame,
    key: str,
    version: str,
    keep: Sequence[str] = (),
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Rows that have a previous row with a non-NULL version, weighted.

    Columns: ``keep``, the version, ``previous_<version>`` and ``__w``, the
    number of input rows the line stands for.  The gap is left to the caller.

    Ties are broken no further than the last kept column: rows that agree up to
    there give the same pairs in any order, so the later columns stay unread.
    """
    ties = tiebreak_columns(df, key, version) if tiebreak is None else list(tiebreak)
    kept = [c for c in keep if c not in (key, version)]
    if set(kept) <= set(ties):
        ties = ties[: max((ties.index(c) + 1 for c in kept), default=0)]
    hist = split_history(df.select(*dict.fromkeys([key, version, *ties, *kept])), key, version, ties)
    n = with_neighbours(hist, [version])
    prev = f"__prev_{version}"
    cols = list(dict.fromkeys([*keep, version]))
    after_other = n.where(F.col("__has_prev") & F.col(prev).isNotNull()).select(
        *cols, F.col(prev).alias(f"previous_{version}"), F.lit(1).cast("bigint").alias(WEIGHT)
    )
    after_copy = n.where((F.col(COPIES) > 1) & F.col(version).isNotNull()).select(
        *cols, F.col(version).alias(f"previous_{version}"), (F.col(COPIES) - 1).alias(WEIGHT)
    )
    return after_other.unionByName(after_copy)


def version_gaps(
    df: DataFrame,
    key: str,
    version: str,
    keep: Sequence[str] = (),
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """One row per row with a previous row whose version is non-NULL, with ``gap_us``.

    ``gap_us`` is the version minus the previous version in microseconds, NULL
    when the row's own version is NULL.  Copies each appear, the later ones
    with gap 0.
    """
    pairs = version_gap_pairs(df, key, version, keep, tiebreak)
    rows = expand_copies(pairs, WEIGHT)
    return rows.withColumn("gap_us", micros_between(f"previous_{version}", version))


def gap_summary(
    pairs: DataFrame,
    by: Sequence[str],
    key: str,
    version: str,
    keys_name: str,
    mean_name: str,
) -> DataFrame:
    """Per group of weighted gap pairs: distinct non-NULL keys and the mean gap, rounded half up.

    The mean pools every gap of the group; NULL gaps are skipped.  Gaps are
    summed per key first, which leaves one row per key to count.
    """
    gap = micros_between(f"previous_{version}", version)
    w = F.col(WEIGHT)
    per_key = pairs.groupBy(*by, key).agg(
        F.sum(F.when(gap.isNotNull(), gap.cast("decimal(38,0)") * w)).alias("__s"),
        F.sum(F.when(gap.isNotNull(), w)).alias("__n"),
    )
    return per_key.groupBy(*by).agg(
        F.count(key).cast("bigint").alias(keys_name),
        _floor_div_half_up(F.sum("__s"), F.sum("__n")).alias(mean_name),
    )


def _floor_div_half_up(s: Column, n: Column) -> Column:
    """``round(s / n)`` half up for a non-negative decimal sum; NULL when ``n`` is 0 or NULL."""
    from snaptrail.functions.numeric import div_half_away

    return div_half_away(s, n, 0)


def change_profile(
    df: DataFrame,
    key: str,
    version: str,
    columns: Sequence[str],
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Per column: consecutive pairs (``transitions``) and pairs whose values differ (``changes``).

    NULL equals NULL and differs from any value.  Equal copies give
    transitions without changes.
    """
    hist = split_history(df, key, version, tiebreak)
    n = with_neighbours(hist, list(columns))
    pairs = F.when(F.col("__has_prev"), F.lit(1)).otherwise(F.lit(0)) + F.col(COPIES) - 1
    aggs = [F.sum(pairs).cast("bigint").alias("transitions")]
    for c in columns:
        differs = F.col("__has_prev") & ~F.col(c).eqNullSafe(F.col(f"__prev_{c}"))
        aggs.append(F.count_if(differs).cast("bigint").alias(f"c_{c}"))
    totals = n.agg(*aggs)
    stacked = totals.select(
        F.col("transitions"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c_{c}").alias("changes")) for c in columns])
        ).alias("__x"),
    )
    return stacked.select(
        "__x.column_name",
        F.coalesce(F.col("transitions"), F.lit(0)).cast("bigint").alias("transitions"),
        F.col("__x.changes").cast("bigint").alias("changes"),
    )


def value_transitions(
    df: DataFrame,
    key: str,
    version: str,
    column: str,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Counts of (earlier value, later value) over consecutive pairs, equal values included."""
    hist = split_history(df, key, version, tiebreak)
    n = with_neighbours(hist, [column])
    moved = n.where(F.col("__has_prev")).select(
        F.col(f"__prev_{column}").alias("from_value"), F.col(column).alias("to_value"), F.lit(1).alias(WEIGHT)
    )
    stayed = n.where(F.col(COPIES) > 1).select(
        F.col(column).alias("from_value"), F.col(column).alias("to_value"), (F.col(COPIES) - 1).alias(WEIGHT)
    )
    return (
        moved.unionByName(stayed)
        .groupBy("from_value", "to_value")
        .agg(F.sum(WEIGHT).cast("bigint").alias("transitions"))
    )


def value_changes(df: DataFrame, key: str, version: str, columns: Sequence[str]) -> DataFrame:
    """One row per column whose value differs from the key's previous row, with both values as text.

    Columns: the key, the later row's version, ``column_name``, ``old_value``
    and ``new_value``.  NULL equals NULL and differs from any value.
    """
    n = with_neighbours(split_history(df, key, version), list(columns))

    def change(c: str) -> Column:
        old, new = F.col(f"__prev_{c}"), F.col(c)
        row = F.struct(
            F.lit(c).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")
        )
        return F.when(F.col("__has_prev") & ~new.eqNullSafe(old), row)

    return n.select(key, version, F.inline(F.array_compact(F.array(*[change(c) for c in columns]))))


def dwell_times(df: DataFrame, key: str, version: str, column: str) -> DataFrame:
    """Per key and value of ``column``: the total time in microseconds (``dwell_us``) that the key spent in it.

    A row's value lasts until the key's next row, and the last row's has no
    time.  Values without any time are left out; versions must not be NULL.
    """
    n = with_neighbours(split_history(df, key, version), [version], previous=False, following=True)
    stays = n.where("__has_next").select(key, column, micros_between(version, f"__next_{version}").alias("__stay"))
    return stays.groupBy(key, column).agg(F.sum("__stay").alias("dwell_us")).where(F.col("dwell_us") > 0)


def compact(
    df: DataFrame,
    key: str,
    version: str,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each key's first row and every row that differs from the previous row.

    The version itself is not compared.  Kept rows are unchanged; copies of
    a row never survive twice.
    """
    compared = [c for c in df.columns if c != version]
    hist = split_history(df, key, version, tiebreak)
    n = with_neighbours(hist, compared)
    same = None
    for c in compared:
        eq = F.col(c).eqNullSafe(F.col(f"__prev_{c}"))
        same = eq if same is None else (same & eq)
    return n.where(~F.col("__has_prev") | ~same).select(*df.columns)


def validity_intervals(
    df: DataFrame,
    key: str,
    version: str,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct rows with ``valid_from``, ``valid_to`` (next row's version) and ``is_current``.

    Copies follow one another in history order, so the last one of each row is
    found by the window that also finds the next row; the log is shuffled once.
    """
    ties = tiebreak_columns(df, key, version)
    if tiebreak is not None:  # copies must stay neighbours
        ties = [*tiebreak, *[c for c in ties if c not in tiebreak]]
    hist = split_history(df, key, version, ties)
    w = hist.piece_window()
    up_to_copies = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    hist.rows = hist.rows.withColumn("__last_copy", F.row_number().over(w) == up_to_copies)
    n = with_neighbours(hist, [version], previous=False, following=True)
    return n.where("__last_copy").select(
        *df.columns,
        F.col(version).alias("valid_from"),
        F.when(F.col("__has_next"), F.col(f"__next_{version}")).alias("valid_to"),
        (~F.col("__has_next")).alias("is_current"),
    )


def sessions(
    df: DataFrame,
    key: str,
    version: str,
    gap_us: int,
) -> DataFrame:
    """Bursts of rows per key separated by more than ``gap_us`` of silence.

    Rows with a NULL key or version are left out.  One row per session:
    key, ``session_start``, ``session_end`` and ``snapshots``.
    """
    dated = df.where(F.col(key).isNotNull() & F.col(version).isNotNull()).select(key, version)
    hist = split_history(dated, key, version, tiebreak=[])
    n = with_neighbours(hist, [version])
    starts = ~F.col("__has_prev") | (micros_between(f"__prev_{version}", version) > F.lit(gap_us))
    n = n.withColumn("__start", F.when(starts, F.col(version)))
    # A range frame gives rows of equal time one value, in whatever order they stand.
    running = hist.piece_window().rangeBetween(Window.unboundedPreceding, Window.currentRow)
    n = n.withColumn("__run", F.max("__start").over(running))
    if hist.has_hot_keys:
        carry = (
            n.where(F.col(PIECE) >= 0)
            .groupBy(key, PIECE)
            .agg(F.max("__start").alias("__last_start"))
        )
        before = Window.partitionBy(key).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
        carry = carry.select(
            F.col(key).alias("__ck"), F.col(PIECE).alias("__cp"), F.max("__last_start").over(before).alias("__carry")
        )
        if hist.edges_broadcast:
            carry = F.broadcast(carry)
        n = n.join(carry, (n[key] == carry["__ck"]) & (n[PIECE] == carry["__cp"]), "left").withColumn(
            "__run", F.coalesce("__run", "__carry")
        )
    return n.groupBy(key, F.col("__run").alias("session_start")).agg(
        F.max(version).alias("session_end"), F.sum(COPIES).cast("bigint").alias("snapshots")
    )


def first_matching(
    df: DataFrame,
    key: str,
    version: str,
    condition: Column,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Each key's first row in history order among rows meeting ``condition``, whole.

    A ``min`` over a struct that compares like history order, so Spark
    combines it before the shuffle.
    """
    ties = tiebreak_columns(df, key, version) if tiebreak is None else list(tiebreak)
    ok = order_key(version, ties).alias("o")
    row = F.struct(*[F.col(c) for c in df.columns]).alias("r")
    return df.where(condition).groupBy(key).agg(F.min(F.struct(ok, row)).alias("__m")).select("__m.r.*")


def first_and_last_values(
    df: DataFrame,
    key: str,
    version: str,
    column: str,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Per key: distinct non-NULL values of ``column``, and its value on the first and last row having one."""
    ties = tiebreak_columns(df, key, version) if tiebreak is None else list(tiebreak)
    ok = order_key(version, ties).alias("o")
    val = F.col(column).alias("v")
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(key)
        .agg(
            F.count_distinct(column).cast("bigint").alias("values"),
            F.min(F.struct(ok, val)).getField("v").alias("first_value"),
            F.max(F.struct(ok, val)).getField("v").alias("last_value"),
        )
    )
