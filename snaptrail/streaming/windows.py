"""Hourly snapshot counts from a stream, accepting rows that arrive late.

Spark's event-time watermark needs a ``timestamp`` column, while the log's
times are zone-less ``timestamp_ntz``.  The event time used here is the
instant whose UTC reading equals the local wall-clock value, so hour windows
are exactly the wall-clock hours whatever the session time zone is; window
bounds are turned back into ``timestamp_ntz`` the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaptrail.functions.timeparts import epoch_micros
from snaptrail.sources.sinks import VersionedTable


def wall_clock_instant(ts: str) -> Column:
    return F.timestamp_micros(epoch_micros(ts))


def wall_clock_ntz(instant: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def start_hourly_counts(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint: str,
    table_path: str,
    version: str = "updated_at",
    by: str = "departure_airport",
    lateness: str = "31 days",
    trigger_once: bool = True,
) -> StreamingQuery:
    """Count rows per hour window of ``version`` and ``by``; rows up to ``lateness`` late still count.

    Each batch appends the new counts of the windows it changed as one part of
    the table at ``table_path``; :func:`hourly_counts` reads the current ones.
    """
    table = VersionedTable(spark, table_path)
    events = stream.where(F.col(version).isNotNull()).withColumn("__event", wall_clock_instant(version))
    counts = (
        events.withWatermark("__event", lateness)
        .groupBy(F.window("__event", "1 hour"), F.col(by))
        .agg(F.count(F.lit(1)).alias("snapshots"))
        .select(
            wall_clock_ntz(F.col("window.start")).alias("window_start"),
            wall_clock_ntz(F.col("window.end")).alias("window_end"),
            by,
            F.col("snapshots").cast("bigint"),
        )
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id + 1)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_counts(spark: SparkSession, table_path: str, by: str = "departure_airport") -> DataFrame:
    """Current count of each window: the largest written, since counts only grow."""
    parts = VersionedTable(spark, table_path).read_all()
    return parts.groupBy("window_start", "window_end", by).agg(F.max("snapshots").alias("snapshots"))
