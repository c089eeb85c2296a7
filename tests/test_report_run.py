"""The report run reads the log as seldom as it can, with the results of each analysis alone. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from snaptrail.operators.latest import newest_rows
from snaptrail.plans import flights as fl
from snaptrail.plans import runs
from snaptrail.sources.sinks import VersionedTable
from tests.helpers import as_multiset, hand_airlines, hand_airports, hand_row, snapshot, snapshots


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _odd_rows() -> list[tuple]:
    """Copies, ties that only later columns break, and NULL keys, airports and times."""
    tied = [
        snapshot(unique_identifier="K", updated_at="2024-01-01 02:00:00", airline_code=code, departure_airport=airport, delay_mins=delay)
        for code, airport, delay in [("XB", "AAA", 1), ("XA", "BBB", 9), ("XA", "BBB", 2), ("XA", None, 2), (None, "CCC", 3)]
    ]
    return [
        *map(hand_row, range(1, 11)),
        *tied,
        tied[0],
        snapshot(unique_identifier="K", updated_at="2024-01-01 00:00:00", departure_airport="AAA"),
        snapshot(unique_identifier="K", departure_airport="AAA"),
        snapshot(updated_at="2024-01-01 00:00:00", departure_airport="AAA"),
        snapshot(updated_at="2024-01-01 05:00:00", departure_airport="AAA"),
        snapshot(),
        snapshot(),
    ]


def _cadence(rows: list[tuple]) -> dict:
    """Flights and mean gap in microseconds per departure airport, worked out row by row."""
    histories, found = defaultdict(list), defaultdict(lambda: (set(), []))
    for r in rows:
        histories[r[0]].append(r)
    for key, history in histories.items():
        history.sort(key=lambda r: [(v is None, v if v is not None else 0) for v in (r[11], *r[1:11], *r[12:])])
        for before, row in zip(history, history[1:]):
            if before[11] is not None:
                keys, gaps = found[row[2]]
                keys |= {key} - {None}
                gaps += [(row[11] - before[11]) // dt.timedelta(microseconds=1)] if row[11] is not None else []
    return {a: (len(keys), int(sum(gaps) / len(gaps) + 0.5) if gaps else None) for a, (keys, gaps) in found.items()}


@pytest.mark.parametrize("hot_rows", ["", "4"])
def test_cadence_with_ties_copies_and_nulls(spark, hot_rows):
    spark.conf.set("snaptrail.skew.hotKeyRows", hot_rows)
    try:
        found = fl.update_cadence_by_airport(snapshots(spark, _odd_rows()), hand_airports(spark)).collect()
    finally:
        spark.conf.unset("snaptrail.skew.hotKeyRows")
    assert {r[0]: (r[3], r[4]) for r in found} == _cadence(_odd_rows())


def test_cadence_shuffles_the_log_once_and_reads_no_later_columns(spark, sf001):
    log = spark.read.parquet(f"{sf001}/flight_snapshots.parquet")
    text = _final_plan(fl.update_cadence_by_airport(log, spark.read.parquet(f"{sf001}/airports.parquet")))
    assert text.count("unique_identifier:string") == 1
    assert "arrival_status" not in text


def test_shared_snapshots_are_not_shuffled_again(spark):
    newest = newest_rows(snapshots(spark, _odd_rows()), "unique_identifier", "updated_at", runs.NEWEST).persist()
    try:
        newest.count()
        for analysis in (fl.latest_state, fl.single_snapshot_flights, fl.two_snapshot_flights):
            found = analysis(newest)
            assert as_multiset(found.collect()) == as_multiset(analysis(snapshots(spark, _odd_rows())).collect())
            assert "InMemoryTableScan" in _final_plan(found)
            assert "Exchange" not in _final_plan(found).split("InMemoryRelation")[0]
    finally:
        newest.unpersist()


@pytest.mark.parametrize("rows", [_odd_rows(), []], ids=["odd rows", "no rows"])
def test_each_report_equals_its_analysis_alone(spark, tmp_path, rows):
    log, airports, airlines = snapshots(spark, rows), hand_airports(spark), hand_airlines(spark)
    counts = dict(map(tuple, runs.flight_report_run(spark, str(tmp_path), log, airports, airlines).collect()))
    assert list(counts) == runs.REPORT_NAMES
    tables = {"flights": log, "airports": airports, "airlines": airlines}
    for name in runs.REPORT_NAMES:
        analysis = getattr(fl, name)
        alone = analysis(*[tables[t] for t in tables if t in analysis.__code__.co_varnames[: analysis.__code__.co_argcount]])
        stored = VersionedTable(spark, f"{tmp_path}/{name}").read()
        assert as_multiset(stored.collect()) == as_multiset(alone.collect()), name
        assert counts[name] == alone.count(), name
