"""Queries over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``flight_snapshots``, ``airports``, ``airlines`` and the
other tables as ``<name>.parquet``.  These are the entry points a scheduler or
notebook calls; the logic lives in :mod:`snaptrail.plans.flights` and the
operators beneath it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptrail.operators.history import gap_summary, version_gap_pairs
from snaptrail.operators.latest import latest_per_key
from snaptrail.operators.profile import log_profile, rows_with_n_versions
from snaptrail.plans import audit as au
from snaptrail.plans import delivery as dv
from snaptrail.plans import flights as fl
from snaptrail.plans import gate
from snaptrail.plans import ingest as ing
from snaptrail.plans import restatement
from snaptrail.plans import trends as tr
from snaptrail.plans import turnarounds
from snaptrail.plans.flights import compact_history as _compact
from snaptrail.plans.flights import snapshot_validity_intervals as _intervals
from snaptrail.sources import tables as tb
from snaptrail.sources.sinks import dataset_dir, write_table


def flight_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    return fl.flight_log_profile(tb.flights(spark, folder))


def single_snapshot_flights(spark: SparkSession, folder: str) -> DataFrame:
    return fl.single_snapshot_flights(tb.flights(spark, folder))


def two_snapshot_flights(spark: SparkSession, folder: str) -> DataFrame:
    return fl.two_snapshot_flights(tb.flights(spark, folder))


def created_at_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return fl.created_at_conflicts(tb.flights(spark, folder))


def updated_before_created(spark: SparkSession, folder: str) -> DataFrame:
    return fl.updated_before_created(tb.flights(spark, folder))


def latest_flights(spark: SparkSession, folder: str) -> DataFrame:
    return fl.latest_flights(tb.flights(spark, folder))


def effective_departures(spark: SparkSession, folder: str) -> DataFrame:
    return fl.effective_departures(tb.flights(spark, folder))


def effective_times(spark: SparkSession, folder: str) -> DataFrame:
    return fl.effective_times(tb.flights(spark, folder))


def flights_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return fl.flights_by_status(tb.flights(spark, folder))


def flights_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return fl.flights_by_country(tb.flights(spark, folder), tb.airports(spark, folder))


def delay_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return fl.delay_by_country(tb.flights(spark, folder), tb.airports(spark, folder))


def status_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return fl.status_by_country(tb.flights(spark, folder), tb.airports(spark, folder))


def delay_by_country_season(spark: SparkSession, folder: str) -> DataFrame:
    return fl.delay_by_country_season(tb.flights(spark, folder), tb.airports(spark, folder))


def update_cadence_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return fl.update_cadence_by_airport(tb.flights(spark, folder), tb.airports(spark, folder))


def identifier_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return fl.identifier_consistency(tb.flights(spark, folder))


def inconsistent_flight_count(spark: SparkSession, folder: str) -> DataFrame:
    return fl.inconsistent_flight_count(tb.flights(spark, folder))


def inconsistent_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    return fl.inconsistent_by_airline(tb.flights(spark, folder), tb.airlines(spark, folder))


def status_country_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return fl.status_country_matrix(tb.flights(spark, folder), tb.airports(spark, folder))


def flights_by_airline_status(spark: SparkSession, folder: str) -> DataFrame:
    return fl.flights_by_airline_status(tb.flights(spark, folder))


def delay_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    return fl.delay_by_airline(tb.flights(spark, folder), tb.airlines(spark, folder))


def delay_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return fl.delay_by_route(tb.flights(spark, folder))


def top_delayed_routes(spark: SparkSession, folder: str) -> DataFrame:
    return fl.top_delayed_routes(tb.flights(spark, folder))


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return fl.busiest_routes(tb.flights(spark, folder))


def monthly_delay_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return fl.monthly_delay_by_country(tb.flights(spark, folder), tb.airports(spark, folder))


def on_time_share_by_airline_month(spark: SparkSession, folder: str) -> DataFrame:
    return fl.on_time_share_by_airline_month(tb.flights(spark, folder))


def airport_daily_departures(spark: SparkSession, folder: str) -> DataFrame:
    return fl.airport_daily_departures(tb.flights(spark, folder))


def delay_by_departure_hour(spark: SparkSession, folder: str) -> DataFrame:
    return fl.delay_by_departure_hour(tb.flights(spark, folder))


def snapshots_per_flight_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return fl.snapshots_per_flight_histogram(tb.flights(spark, folder))


def snapshot_version_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return fl.snapshot_version_gaps(tb.flights(spark, folder))


def column_change_profile(spark: SparkSession, folder: str) -> DataFrame:
    return fl.column_change_profile(tb.flights(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return fl.status_transitions(tb.flights(spark, folder))


def snapshot_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return fl.snapshot_sessions(tb.flights(spark, folder))


def diverted_flights(spark: SparkSession, folder: str) -> DataFrame:
    return fl.diverted_flights(tb.flights(spark, folder))


def arrival_report_latency(spark: SparkSession, folder: str) -> DataFrame:
    return fl.arrival_report_latency(tb.flights(spark, folder))


def overactive_flights(spark: SparkSession, folder: str) -> DataFrame:
    return fl.overactive_flights(tb.flights(spark, folder))


# --------------------------------------------------------------- over time


def delay_by_airline_season(spark: SparkSession, folder: str) -> DataFrame:
    return tr.delay_by_airline_season(tb.flights(spark, folder), tb.airlines(spark, folder))


def season_delay_effect(spark: SparkSession, folder: str) -> DataFrame:
    return tr.season_delay_effect(tb.flights(spark, folder), tb.airports(spark, folder))


def route_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    return tr.route_delay_trend(tb.flights(spark, folder))


def identifier_mismatch_fields(spark: SparkSession, folder: str) -> DataFrame:
    return tr.identifier_mismatch_fields(tb.flights(spark, folder))


def status_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    return tr.status_dwell_times(tb.flights(spark, folder))


def late_snapshot_share_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return tr.late_snapshot_share_by_airport(tb.flights(spark, folder))


def delay_estimate_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return tr.delay_estimate_accuracy(tb.flights(spark, folder))


def daily_status_board(spark: SparkSession, folder: str) -> DataFrame:
    return tr.daily_status_board(tb.flights(spark, folder))


def flight_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log of changed values and return it."""
    table = tr.flight_change_log(tb.flights(spark, folder))
    return write_table(spark, f"{dataset_dir(spark, folder, 'history')}/flight_change_log", table)


# ------------------------------------------------------------ quality checks


def flight_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Write the published and the quarantined flights; returns each flight with its flags."""
    return gate.flight_quality_gate(spark, dataset_dir(spark, folder, "gate"), tb.flights(spark, folder))


def repeated_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    return au.repeated_snapshot_rows(tb.flights(spark, folder))


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return au.duplicate_dimension_keys(tb.airports(spark, folder), tb.airlines(spark, folder))


def orphan_airline_codes(spark: SparkSession, folder: str) -> DataFrame:
    return au.orphan_airline_codes(tb.flights(spark, folder), tb.airlines(spark, folder))


def orphan_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    return au.orphan_airport_codes(tb.flights(spark, folder), tb.airports(spark, folder))


def quality_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the audit and write it as the ``quality_audit_report`` table."""
    report = au.quality_audit_report(
        tb.flights(spark, folder), tb.airports(spark, folder), tb.airlines(spark, folder)
    )
    return write_table(spark, f"{dataset_dir(spark, folder, 'audit')}/quality_audit_report", report)


def snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return au.snapshot_as_of(tb.flights(spark, folder))


# ------------------------------------------------------------ stored tables


def enriched_latest_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the enriched latest-state reporting table."""
    table = au.enriched_latest_flights(
        tb.flights(spark, folder), tb.airports(spark, folder), tb.airlines(spark, folder)
    )
    return write_table(spark, f"{dataset_dir(spark, folder, 'reporting')}/enriched_latest_flights", table)


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the snapshot log and write the compacted history table."""
    table = _compact(tb.flights(spark, folder))
    return write_table(spark, f"{dataset_dir(spark, folder, 'history')}/compact_history", table)


def snapshot_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the versioned history with validity intervals."""
    table = _intervals(tb.flights(spark, folder))
    return write_table(spark, f"{dataset_dir(spark, folder, 'history')}/snapshot_validity_intervals", table)


def materialize_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write each flight's latest snapshot as the reusable latest-state table."""
    path = f"{dataset_dir(spark, folder, 'materialize')}/latest_state"
    return dv.materialize_latest(spark, path, tb.flights(spark, folder))


# ------------------------------------------------------------------ delivery


def delta_row_classes(spark: SparkSession, folder: str) -> DataFrame:
    return dv.delta_row_classes(tb.flights(spark, folder), tb.delta(spark, folder))


def build_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivery to the stored history, dropping exact repeats; returns the history."""
    path = f"{dataset_dir(spark, folder, 'build_history')}/history"
    return dv.extend_history(spark, path, tb.flights(spark, folder), tb.delta(spark, folder))


def upsert_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivery into the stored latest-state table; returns the table."""
    path = f"{dataset_dir(spark, folder, 'upsert')}/latest_state"
    return dv.upsert_latest_state(spark, path, tb.flights(spark, folder), tb.delta(spark, folder))


def latest_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change feed of merging the delivery, written next to the updated latest state."""
    return dv.delivery_changes(
        spark, dataset_dir(spark, folder, "changes"), tb.flights(spark, folder), tb.delta(spark, folder)
    )


def monthly_report_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Published monthly figures that the delivery changes, old and new; the stored report is brought up to date."""
    return restatement.restate_monthly_report(
        spark,
        dataset_dir(spark, folder, "monthly_report"),
        tb.flights(spark, folder),
        tb.delta(spark, folder),
        tb.airports(spark, folder),
    )


# -------------------------------------------------------------------- ingest


def ingest_status_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered lines and write accepted rows and the quarantine; returns accepted rows."""
    accepted, _ = ing.write_ingest(spark, dataset_dir(spark, folder, "ingest"), tb.feed_lines(spark, folder))
    return accepted


def quarantine_status_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered lines and write both outputs; returns the quarantine."""
    _, rejected = ing.write_ingest(spark, dataset_dir(spark, folder, "ingest"), tb.feed_lines(spark, folder))
    return rejected


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ing.feed_file_summary(tb.feed_lines(spark, folder))


# -------------------------------------------------------------------- events


def events_latest_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_key(tb.events(spark, folder), "user_id", "ts")


def events_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    return log_profile(tb.events(spark, folder).select("user_id"), "user_id")


def events_single_event_users(spark: SparkSession, folder: str) -> DataFrame:
    return rows_with_n_versions(tb.events(spark, folder), "user_id", 1)


def events_gap_by_type(spark: SparkSession, folder: str) -> DataFrame:
    pairs = version_gap_pairs(tb.events(spark, folder), "user_id", "ts", keep=["user_id", "event_type"])
    return gap_summary(pairs, ["event_type"], "user_id", "ts", "users", "mean_gap_us")


# ------------------------------------------------------- seasons and turnarounds


def season_status_shares(spark: SparkSession, folder: str) -> DataFrame:
    return tr.season_status_shares(tb.flights(spark, folder), tb.airports(spark, folder))


def country_excess_delay(spark: SparkSession, folder: str) -> DataFrame:
    return tr.country_excess_delay(tb.flights(spark, folder), tb.airports(spark, folder))


def turnaround_delay_chain(spark: SparkSession, folder: str) -> DataFrame:
    return turnarounds.turnaround_delay_chain(tb.flights(spark, folder))


def delay_origin_flights(spark: SparkSession, folder: str) -> DataFrame:
    return turnarounds.delay_origin_flights(spark, dataset_dir(spark, folder, "delay_origins"), tb.flights(spark, folder))


# -------------------------------------------------------- approximate reports


def approx_distinct_flights_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return au.approx_distinct_flights_by_day(tb.flights(spark, folder))


def approx_delay_quantiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return au.approx_delay_quantiles_by_country(tb.flights(spark, folder), tb.airports(spark, folder))


def approx_gap_quantiles_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return au.approx_gap_quantiles_by_airport(tb.flights(spark, folder))


def frequent_routes_approx(spark: SparkSession, folder: str) -> DataFrame:
    return au.frequent_routes_approx(tb.flights(spark, folder))


def stratified_flight_sample(spark: SparkSession, folder: str) -> DataFrame:
    return au.stratified_flight_sample(tb.flights(spark, folder))


# -------------------------------------------------------------------- models


def delay_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    from snaptrail.plans import models

    return models.delay_prediction_model(tb.flights(spark, folder))


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    from snaptrail.plans import models

    return models.cancellation_risk_model(tb.flights(spark, folder))


# ------------------------------------------------------------ runs and review


def delay_anomaly_flights(spark: SparkSession, folder: str) -> DataFrame:
    from snaptrail.plans.anomaly import delay_anomaly_flights as anomalies

    return anomalies(tb.flights(spark, folder), tb.airports(spark, folder))


def flight_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write the seventeen flight analyses; one row per analysis with its row count."""
    from snaptrail.plans import runs

    return runs.flight_report_run(
        spark, dataset_dir(spark, folder, "reports"), tb.flights(spark, folder), tb.airports(spark, folder), tb.airlines(spark, folder)
    )


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly load over the folder's delivered lines and stored history; returns the latest state."""
    from snaptrail.plans import runs

    return runs.daily_load(
        spark,
        dataset_dir(spark, folder, "daily_load"),
        tb.feed_lines(spark, folder),
        tb.flights(spark, folder),
        tb.airports(spark, folder),
        tb.airlines(spark, folder),
    )
