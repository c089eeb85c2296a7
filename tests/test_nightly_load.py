"""The nightly load and its audit do each piece of work once. All rows and lines are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from snaptrail.columns import SNAPSHOT_COLUMNS
from snaptrail.operators.quality import repeated_marks
from snaptrail.plans import audit, runs
from snaptrail.plans.flights import latest_state
from snaptrail.sources.feed import accepted_rows, classify_lines, quarantined_lines
from snaptrail.sources.sinks import VersionedTable
from tests.helpers import as_multiset, hand_airlines, hand_airports, hand_flights, hand_row, snapshot, snapshots

LINES = [
    ",".join(SNAPSHOT_COLUMNS),
    "",
    "XA-1-20240115-AAA-BBB,XA,AAA,BBB,2024-01-15 10:00:00,,,,7,OT,2024-01-15 00:00:00,2024-01-16 00:00:00,,,",
    "XA-1-20240115-AAA-BBB,XA,AAA,BBB,2024-01-15 10:00:00,,,,7,OT,2024-01-15 00:00:00,2024-01-16 00:00:00,,,",
    ",,,,,,,,,,,,,,",
    "too,few",
    "XN-9,XN,AAA,BBB,2024-02-30 10:00:00,,,,,,,,,,",
    "XN-9,XN,AAA,BBB,,,,,1.5,,,,,,",
]


def _lines(spark, lines: list[str]):
    return spark.createDataFrame(
        [(i, "a.csv", i + 1, line) for i, line in enumerate(lines)], "line_id bigint, file_name string, line_no bigint, line string"
    )


def test_audit_reduces_the_log_to_its_latest_rows_once(spark, sf001):
    log, airports, airlines = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("flight_snapshots", "airports", "airlines"))
    text = audit.quality_audit_report(log, airports, airlines)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("WindowGroupLimit") == 1


def test_audit_counts_repeats_and_latest_rows(spark):
    rows = [*map(hand_row, range(1, 11)), hand_row(1), hand_row(1), snapshot(), snapshot(), snapshot(airline_code="??")]
    log, dims = snapshots(spark, rows), (hand_airports(spark), hand_airlines(spark))
    found = dict(map(tuple, audit.quality_audit_report(log, *dims).collect()))
    assert list(sorted(found)) == sorted(audit.AUDIT_CHECKS)
    assert (found["repeated_rows"], found["null_identifier"]) == (3, 3)
    # Of the latest rows, XZ-4 has neither a known airline nor a known airport.
    latest = latest_state(log)
    assert found["unknown_airline"] == latest.where(~F.col("airline_code").isin("XA", "XB")).count()
    assert found["unknown_departure_airport"] == 1
    stored = audit.quality_audit_report(log, *dims, latest, repeated_marks(log))
    assert dict(map(tuple, stored.collect())) == found


def test_nightly_load_writes_what_each_step_gives_alone(spark, tmp_path):
    for name, texts in (("odd", LINES), ("none", [])):
        lines, out = _lines(spark, texts), f"{tmp_path}/{name}"
        state = runs.daily_load(spark, out, lines, hand_flights(spark), hand_airports(spark), hand_airlines(spark))

        def table(path: str) -> list[tuple]:
            return as_multiset(VersionedTable(spark, f"{out}/{path}").read().collect())

        assert table("ingest/snapshots") == as_multiset(accepted_rows(lines).collect())
        assert table("ingest/quarantine") == as_multiset(quarantined_lines(lines).collect())
        history = hand_flights(spark).unionByName(accepted_rows(lines).select(*SNAPSHOT_COLUMNS)).dropDuplicates()
        assert as_multiset(state.collect()) == as_multiset(latest_state(history).collect())
        alone = audit.quality_audit_report(history, hand_airports(spark), hand_airlines(spark))
        assert table("quality_audit_report") == as_multiset(alone.collect())


def test_nightly_load_parses_lines_once(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(runs, "classify_lines", lambda lines: calls.append(1) or classify_lines(lines))
    monkeypatch.setattr("snaptrail.sources.feed.classify_lines", lambda lines: calls.append(2) or classify_lines(lines))
    runs.daily_load(spark, str(tmp_path), _lines(spark, LINES), hand_flights(spark), hand_airports(spark), hand_airlines(spark))
    assert calls == [1]
