"""Previous and next rows in a key's history, safe for keys that hold a large share of the log.

A plain ``lag`` window sends each key to a single task, so one flight
identifier re-sent by a looping feed would put a third of the log in one task.
Here the keys are first counted.  Keys with fewer than ``hot_key_rows`` rows
take the plain window.  Rows of the larger, "hot", keys are

1. collapsed to distinct rows carrying their number of copies, since copies
   are adjacent in history order and cannot be split apart;
2. sorted by key and history order over many tasks, which cuts them into pieces
   of consecutive history of about ``rows_per_piece`` rows each, however the
   versions are spread over time; the piece numbers are stored with the rows,
   so that a task that is run again finds the same pieces;
3. windowed per (key, piece), after which the first and last row of each
   piece are completed from the neighbouring piece through a small table of
   piece edges.

The result has one row per input row for ordinary keys and one row per
distinct row for hot keys, with ``__copies`` telling how many input rows it
stands for.  All of it is expressed with DataFrame operators; the only actions
are one grouped count of the keys, which also sizes the broadcasts, and the
checkpoint of the hot rows, if there are any.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.order import history_order, order_key, tiebreak_columns

HOT_KEY_ROWS_CONF = "snaptrail.skew.hotKeyRows"
ROWS_PER_PIECE_CONF = "snaptrail.skew.rowsPerPiece"
DEFAULT_HOT_KEY_ROWS = 1_000_000
DEFAULT_ROWS_PER_PIECE = 500_000
# Tables of hot keys or piece edges up to this many rows are broadcast.
EDGE_BROADCAST_ROWS = 1_000_000
PIECES_PER_PARTITION = 4

COPIES = "__copies"
PIECE = "__piece"


def _conf_int(df: DataFrame, name: str, default: int) -> int:
    value = df.sparkSession.conf.get(name, None)
    return int(value) if value else default


@dataclass
class History:
    """Rows tagged with the piece of history they belong to."""

    rows: DataFrame
    key: str
    version: str
    tiebreak: list[str]
    has_hot_keys: bool
    edges_broadcast: bool

    def order(self) -> list[Column]:
        return history_order(self.version, self.tiebreak)

    def piece_window(self) -> Window:
        return Window.partitionBy(self.key, PIECE).orderBy(*self.order())


def split_history(
    df: DataFrame,
    key: str,
    version: str,
    tiebreak: Sequence[str] | None = None,
    hot_key_rows: int | None = None,
    rows_per_piece: int | None = None,
) -> History:
    """Tag rows with ``__copies`` and ``__piece`` (-1 for ordinary keys)."""
    ties = tiebreak_columns(df, key, version) if tiebreak is None else list(tiebreak)
    hot_rows = hot_key_rows or _conf_int(df, HOT_KEY_ROWS_CONF, DEFAULT_HOT_KEY_ROWS)
    per_piece = rows_per_piece or _conf_int(df, ROWS_PER_PIECE_CONF, DEFAULT_ROWS_PER_PIECE)

    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= hot_rows)
    summary = stats.agg(F.count(F.lit(1)).alias("keys"), F.sum("__n").alias("rows")).first()
    n_hot = int(summary["keys"])
    cold_tags = {COPIES: F.lit(1).cast("bigint"), PIECE: F.lit(-1).cast("bigint")}
    if n_hot == 0:
        return History(df.withColumns(cold_tags), key, version, ties, False, True)

    info = stats.select(F.col(key).alias("__hk"), F.lit(True).alias("__hot"))
    if n_hot <= EDGE_BROADCAST_ROWS:
        info = F.broadcast(info)
    tagged = df.join(info, df[key].eqNullSafe(info["__hk"]), "left")
    cold = tagged.where(F.col("__hot").isNull()).select(*df.columns).withColumns(cold_tags)
    hot = tagged.where("__hot").groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias(COPIES))
    # As sorting more partitions than the session shuffles into costs more than it spreads, pieces then grow.
    most = PIECES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = min(-(-int(summary["rows"]) // per_piece), most)
    ordered = hot.repartitionByRange(pieces, F.asc_nulls_last(key), *history_order(version, ties))
    stored = ordered.withColumn(PIECE, F.spark_partition_id().cast("bigint")).checkpoint()
    # A piece of the sorted rows may hold the end of one key and the beginning of the next.
    return History(cold.unionByName(stored), key, version, ties, True, pieces + n_hot <= EDGE_BROADCAST_ROWS)


def with_neighbours(
    history: History,
    carry: Sequence[str],
    previous: bool = True,
    following: bool = False,
) -> DataFrame:
    """Add ``__prev_<c>`` / ``__next_<c>`` for each carried column, with ``__has_prev`` / ``__has_next``.

    "Previous" is the preceding distinct row for hot keys, and the preceding
    row for ordinary keys; copies of a hot row follow one another, which
    callers account for through ``__copies``.
    """
    rows = history.rows
    w = history.piece_window()
    pos = F.row_number().over(w)
    if previous:
        rows = rows.withColumn("__has_prev", pos > 1)
        rows = rows.select("*", *[F.lag(c).over(w).alias(f"__prev_{c}") for c in carry])
    if following:
        rows = rows.withColumn("__has_next", F.lead(F.lit(True)).over(w).isNotNull())
        rows = rows.select("*", *[F.lead(c).over(w).alias(f"__next_{c}") for c in carry])
    if not history.has_hot_keys:
        return rows

    key = history.key
    ok = order_key(history.version, history.tiebreak).alias("o")
    payload = F.struct(*[F.col(c) for c in carry]).alias("v")
    edges = (
        history.rows.where(F.col(PIECE) >= 0)
        .groupBy(key, PIECE)
        .agg(F.max(F.struct(ok, payload)).alias("__last"), F.min(F.struct(ok, payload)).alias("__first"))
    )
    pw = Window.partitionBy(key).orderBy(PIECE)
    edges = edges.select(
        F.col(key).alias("__ek"),
        F.col(PIECE).alias("__ep"),
        F.lag("__last").over(pw).alias("__pl"),
        F.lead("__first").over(pw).alias("__nf"),
    )
    if history.edges_broadcast:
        edges = F.broadcast(edges)
    joined = rows.join(
        edges, rows[key].eqNullSafe(edges["__ek"]) & (rows[PIECE] == edges["__ep"]), "left"
    )
    replaced: dict[str, Column] = {}
    if previous:
        replaced["__has_prev"] = F.col("__has_prev") | F.col("__pl").isNotNull()
        for c in carry:
            replaced[f"__prev_{c}"] = F.when(F.col("__has_prev"), F.col(f"__prev_{c}")).otherwise(
                F.col("__pl.v").getField(c)
            )
    if following:
        replaced["__has_next"] = F.col("__has_next") | F.col("__nf").isNotNull()
        for c in carry:
            replaced[f"__next_{c}"] = F.when(F.col("__has_next"), F.col(f"__next_{c}")).otherwise(
                F.col("__nf.v").getField(c)
            )
    keep = [F.col(c) for c in rows.columns if c not in replaced]
    return joined.select(*keep, *[e.alias(n) for n, e in replaced.items()])


def expand_copies(df: DataFrame, copies: str = COPIES, chunk: int = 100_000) -> DataFrame:
    """One row per copy, without the ``copies`` column.

    Rows standing for more than ``chunk`` copies are first cut into chunks
    that are spread over tasks, so no task writes one huge run of copies.
    """
    cols = [c for c in df.columns if c != copies]
    small = df.where(F.col(copies) <= chunk)
    small = small.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(copies))))
    big = df.where(F.col(copies) > chunk)
    starts = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(copies) - 1) / F.lit(chunk)).cast("bigint"))
    big = big.withColumn("__chunk", F.explode(starts)).withColumn(
        "__chunk_rows", F.least(F.lit(chunk).cast("bigint"), F.col(copies) - F.col("__chunk") * F.lit(chunk))
    )
    big = big.repartition("__chunk").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__chunk_rows")))
    )
    return small.select(*cols).unionByName(big.select(*cols))
