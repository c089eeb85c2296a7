"""Scheduled entry points that run many analyses and write their tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.columns import FLIGHT_KEY, FLIGHT_VERSION, SNAPSHOT_COLUMNS
from snaptrail.operators.latest import newest_rows
from snaptrail.operators.quality import repeated_marks
from snaptrail.plans import audit, delivery, flights
from snaptrail.sources.feed import accepted_rows, classify_lines, quarantined_lines
from snaptrail.sources.sinks import VersionedTable

REPORT_NAMES = [
    "flight_log_profile",
    "single_snapshot_flights",
    "two_snapshot_flights",
    "created_at_conflicts",
    "updated_before_created",
    "latest_flights",
    "effective_departures",
    "effective_times",
    "flights_by_status",
    "flights_by_country",
    "delay_by_country",
    "status_by_country",
    "delay_by_country_season",
    "update_cadence_by_airport",
    "identifier_consistency",
    "inconsistent_flight_count",
    "inconsistent_by_airline",
]

# Three rows of a flight tell whether it has one snapshot, two or more.
NEWEST = 3


def _analyses(
    log: DataFrame,
    latest: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    newest: DataFrame | None = None,
    stored: dict[str, DataFrame] | None = None,
) -> dict[str, Callable[[], DataFrame]]:
    """Each analysis over its cheapest correct input: the latest state is its own latest state.

    ``newest`` holds the last three snapshots of each flight, and ``stored``
    the analyses written so far, where these are there to be reused.
    """
    few = log if newest is None else newest

    def checked() -> DataFrame | None:
        return stored.get("identifier_consistency") if stored else None

    return {
        "flight_log_profile": lambda: flights.flight_log_profile(log),
        "single_snapshot_flights": lambda: flights.single_snapshot_flights(few),
        "two_snapshot_flights": lambda: flights.two_snapshot_flights(few),
        "created_at_conflicts": lambda: flights.created_at_conflicts(log),
        "updated_before_created": lambda: flights.updated_before_created(log),
        "latest_flights": lambda: flights.latest_flights(latest, reduced=True),
        "effective_departures": lambda: flights.effective_departures(latest, reduced=True),
        "effective_times": lambda: flights.effective_times(latest, reduced=True),
        "flights_by_status": lambda: flights.flights_by_status(latest, reduced=True),
        "flights_by_country": lambda: flights.flights_by_country(latest, airports, reduced=True),
        "delay_by_country": lambda: flights.delay_by_country(latest, airports, reduced=True),
        "status_by_country": lambda: flights.status_by_country(latest, airports, reduced=True),
        "delay_by_country_season": lambda: flights.delay_by_country_season(latest, airports, reduced=True),
        "update_cadence_by_airport": lambda: flights.update_cadence_by_airport(log, airports),
        "identifier_consistency": lambda: flights.identifier_consistency(latest, reduced=True),
        "inconsistent_flight_count": lambda: flights.inconsistent_flight_count(latest, reduced=True, checked=checked()),
        "inconsistent_by_airline": lambda: flights.inconsistent_by_airline(latest, airlines, reduced=True, checked=checked()),
    }


def flight_report_run(
    spark: SparkSession, out_dir: str, log: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Write all seventeen flight analyses under ``out_dir/<name>``; one row per analysis with its row count.

    Rows are counted as they are written.  The latest state is computed and
    stored once, and the analyses of latest rows read that table as it is
    instead of reducing any rows again.  The newest snapshots of each flight
    are kept on the executors' disks during the run, already grouped by flight
    for the latest state and the flights with one or two snapshots.
    """
    newest = newest_rows(log.select(*SNAPSHOT_COLUMNS), FLIGHT_KEY, FLIGHT_VERSION, NEWEST).persist(StorageLevel.DISK_ONLY)
    stored, counts = {}, []
    try:
        latest = VersionedTable(spark, f"{out_dir}/_latest_state").write(flights.latest_state(newest))
        for name, build in _analyses(log, latest, airports, airlines, newest, stored).items():
            written = Observation()
            rows = build().observe(written, F.count(F.lit(1)).alias("rows"))
            stored[name] = VersionedTable(spark, f"{out_dir}/{name}").write(rows)
            counts.append((name, written.get["rows"]))
    finally:
        newest.unpersist()
    schema = T.StructType([T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def daily_load(
    spark: SparkSession,
    out_dir: str,
    lines: DataFrame,
    history: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
) -> DataFrame:
    """Nightly load: ingest the delivered lines, extend the history, upsert the latest state, rewrite the audit.

    Tables under ``out_dir``: ``ingest/snapshots``, ``ingest/quarantine``,
    ``history``, ``latest_state`` and ``quality_audit_report``.  Every table is
    a pure function of its inputs, so a rerun after a failure, or with the
    same files, writes the same content.  Returns the latest-state table.
    """
    parsed = classify_lines(lines).persist(StorageLevel.DISK_ONLY)
    try:
        accepted = VersionedTable(spark, f"{out_dir}/ingest/snapshots").write(accepted_rows(lines, parsed))
        VersionedTable(spark, f"{out_dir}/ingest/quarantine").write(quarantined_lines(lines, parsed))
    finally:
        parsed.unpersist()
    new_rows = accepted.select(*SNAPSHOT_COLUMNS)
    extended = delivery.extend_history(spark, f"{out_dir}/history", history, new_rows)
    state = delivery.upsert_latest_state(spark, f"{out_dir}/latest_state", history, new_rows)
    marks = repeated_marks(extended.select(*SNAPSHOT_COLUMNS)).persist(StorageLevel.DISK_ONLY)
    try:
        VersionedTable(spark, f"{out_dir}/quality_audit_report").write(
            audit.quality_audit_report(extended, airports, airlines, state, marks)
        )
    finally:
        marks.unpersist()
    return state
