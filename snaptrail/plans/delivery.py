"""Deliveries of snapshots: classify them, extend the history, maintain the latest state.

The stored tables are versioned folders (:mod:`snaptrail.sources.sinks`), so
each step writes a new version and a rerun with the same delivery gives the
same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.columns import FLIGHT_KEY as KEY
from snaptrail.columns import FLIGHT_VERSION as VERSION
from snaptrail.columns import SNAPSHOT_COLUMNS
from snaptrail.operators.merge import classify_delivery, new_distinct_rows, state_changes, upsert_latest
from snaptrail.plans.flights import latest_state
from snaptrail.sources.sinks import VersionedTable

ROW_CLASSES = ["resent", "new_flight", "newer", "stale"]


def delta_row_classes(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Delivery rows counted by class; all four classes always present."""
    classed = classify_delivery(stored.select(*SNAPSHOT_COLUMNS), delivery.select(*SNAPSHOT_COLUMNS), KEY, VERSION)
    totals = classed.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("row_class") == c, F.col("__copies"))), F.lit(0)).cast("bigint").alias(c)
            for c in ROW_CLASSES
        ]
    )
    return totals.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("row_class"), F.col(c).alias("rows")) for c in ROW_CLASSES])).alias(
            "__c"
        )
    ).select("__c.*")


def extend_history(spark: SparkSession, history_path: str, base: DataFrame, delivery: DataFrame) -> DataFrame:
    """Append a delivery's new distinct rows to the history table at ``history_path``.

    The table starts as the distinct rows of ``base``.  Each later write adds
    only the rows the history lacks, as a part of its own, so appending the
    same delivery twice adds nothing.  Returns the stored history, the union of
    all parts.
    """
    table = VersionedTable(spark, history_path)
    if not table.exists():
        table.write(base.select(*SNAPSHOT_COLUMNS).dropDuplicates())
    history = table.read_all().select(*SNAPSHOT_COLUMNS)
    table.write(new_distinct_rows(history, delivery.select(*SNAPSHOT_COLUMNS), KEY))
    return table.read_all()


def materialize_latest(spark: SparkSession, path: str, flights: DataFrame) -> DataFrame:
    """Store each flight's latest row as a new version of the table at ``path``."""
    return VersionedTable(spark, path).write(latest_state(flights))


def upsert_latest_state(spark: SparkSession, path: str, base: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into the latest-state table at ``path``, first built from ``base`` if absent."""
    table = VersionedTable(spark, path)
    state = table.read() if table.exists() else table.write(latest_state(base))
    merged = upsert_latest(state.select(*SNAPSHOT_COLUMNS), delivery.select(*SNAPSHOT_COLUMNS), KEY, VERSION)
    return table.write(merged)


def latest_state_changes(old_state: DataFrame, new_state: DataFrame) -> DataFrame:
    """Change feed between two latest-state tables: inserts and updates."""
    changed = state_changes(old_state.select(*SNAPSHOT_COLUMNS), new_state.select(*SNAPSHOT_COLUMNS), KEY)
    return changed.select(
        KEY,
        F.when(F.col("__had").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change_type"),
        F.col(f"__o_{VERSION}").alias("old_updated_at"),
        F.col(VERSION).alias("new_updated_at"),
        F.col("__o_arrival_status").alias("old_arrival_status"),
        F.col("arrival_status").alias("new_arrival_status"),
    )


def delivery_changes(spark: SparkSession, folder_path: str, stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge ``delivery`` into the latest state of ``stored`` and write the change feed beside it.

    Writes ``latest_state`` and ``changes`` under ``folder_path``; returns the change feed.
    """
    old = VersionedTable(spark, f"{folder_path}/latest_before").write(latest_state(stored))
    new = VersionedTable(spark, f"{folder_path}/latest_state").write(
        upsert_latest(old.select(*SNAPSHOT_COLUMNS), delivery.select(*SNAPSHOT_COLUMNS), KEY, VERSION)
    )
    return VersionedTable(spark, f"{folder_path}/changes").write(latest_state_changes(old, new))
