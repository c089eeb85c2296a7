"""Streaming queries over a folder of tables: each takes ``(spark, folder)``.

A table is streamed where it lies.  Each call starts from a new checkpoint in
the shared folder, processes all input available and returns the final table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from snaptrail.columns import FLIGHT_KEY, FLIGHT_VERSION, SNAPSHOT_COLUMNS
from snaptrail.sources import tables as tb
from snaptrail.sources.sinks import VersionedTable, shared_dir
from snaptrail.streaming import reports
from snaptrail.streaming.ingest import start_ingest
from snaptrail.streaming.latest_state import LatestStateStream, current_state
from snaptrail.streaming.windows import hourly_counts, start_hourly_counts

# What stream_hourly_snapshot_counts returns, in DuckDB's SQL.
HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', updated_at) AS window_start,
       date_trunc('hour', updated_at) + INTERVAL 1 HOUR AS window_end,
       departure_airport, CAST(count(*) AS BIGINT) AS snapshots
FROM flight_snapshots WHERE updated_at IS NOT NULL
GROUP BY 1, 2, 3
"""


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the files of one table of the folder, conformed to its declared schema."""
    path = tb.table_path(folder, name)
    # Given as a pattern, the path may be a single file as well as a folder of files.
    pattern = f"{path[:-1]}[{path[-1]}]"
    rows = spark.readStream.schema(spark.read.parquet(path).schema).parquet(pattern)
    return tb.conform(rows, tb.SCHEMAS[name])


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/stream-runs/{name}-{uuid.uuid4().hex[:12]}"


def _run_latest_state(spark: SparkSession, folder: str, run: str, report_list: list) -> LatestStateStream:
    job = LatestStateStream(
        spark, f"{run}/checkpoint", f"{run}/latest_state", FLIGHT_KEY, FLIGHT_VERSION, report_list
    )
    job.start(table_stream(spark, folder, "flight_snapshots")).awaitTermination()
    return job


def stream_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight's latest snapshot, kept current from the stream."""
    job = _run_latest_state(spark, folder, _run_dir(spark, "latest_state"), [])
    return current_state(job).select(*SNAPSHOT_COLUMNS)


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest flights by arrival status, kept current from the stream."""
    run = _run_dir(spark, "status_counts")
    report = reports.status_counts_report(spark, f"{run}/status_counts")
    _run_latest_state(spark, folder, run, [report])
    return reports.status_counts(report)


def stream_delay_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and mean delay by departure country, kept current from the stream."""
    run = _run_dir(spark, "delay_by_country")
    report = reports.delay_by_country_report(spark, f"{run}/delay_by_country", tb.airports(spark, folder))
    _run_latest_state(spark, folder, run, [report])
    return reports.delay_by_country(report)


def stream_hourly_snapshot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots per hour and departure airport, late ones included."""
    run = _run_dir(spark, "hourly_counts")
    rows = table_stream(spark, folder, "flight_snapshots")
    start_hourly_counts(spark, rows, f"{run}/checkpoint", f"{run}/hourly_counts").awaitTermination()
    return hourly_counts(spark, f"{run}/hourly_counts")


def stream_ingest_status_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of the delivered lines; rejected lines go to a quarantine table beside them."""
    run = _run_dir(spark, "ingest")
    lines = table_stream(spark, folder, "feed_lines")
    start_ingest(spark, lines, f"{run}/checkpoint", f"{run}/snapshots", f"{run}/quarantine").awaitTermination()
    return VersionedTable(spark, f"{run}/snapshots").read_all()
