"""The seventeen flight analyses on the ten-row hand fixture, with hand-worked answers."""

from __future__ import annotations

import pytest

from snaptrail.columns import SNAPSHOT_COLUMNS
from snaptrail.plans import flights as fl
from tests.helpers import hand_airlines, hand_airports, hand_flights, hand_row

HOUR_US = 3_600_000_000


@pytest.fixture(scope="module")
def f(spark):
    return hand_flights(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_set(df):
    return sorted(rows(df), key=repr)


def test_profile(f):
    assert rows(fl.flight_log_profile(f)) == [(10, 6, 3)]


def test_single_and_two_snapshot_flights(f):
    assert as_set(fl.single_snapshot_flights(f)) == sorted([hand_row(i) for i in (4, 7, 10)], key=repr)
    assert as_set(fl.two_snapshot_flights(f)) == sorted([hand_row(i) for i in (5, 6, 8, 9)], key=repr)


def test_quality_checks(f):
    assert rows(fl.created_at_conflicts(f)) == [("XB-3-20240720-BBB-AAA", 2)]
    assert rows(fl.updated_before_created(f)) == [hand_row(7)]


def test_latest_keeps_whole_newest_row(f):
    latest = fl.latest_flights(f)
    assert latest.columns == [*SNAPSHOT_COLUMNS, "rn"]
    got = sorted([tuple(r)[:-1] for r in latest.collect()], key=repr)
    # Row 9 beats row 8: a NULL update time counts as the newest.
    assert got == sorted([hand_row(i) for i in (3, 4, 6, 7, 9, 10)], key=repr)
    assert {r.rn for r in latest.collect()} == {1}


def test_effective_times(f):
    by_key = {r.unique_identifier: r for r in fl.effective_times(f).collect()}
    row4 = by_key["XA-2-20240410-AAA-CCC"]
    created = row4.created_at
    assert (row4.effective_local_departure, row4.effective_local_actual_departure) == (created, created)
    assert (row4.effective_local_arrival, row4.effective_local_actual_arrival) == (created, created)
    row10 = by_key["XB-6"]
    assert row10.effective_local_actual_departure == row10.local_departure
    assert row10.effective_local_actual_arrival == row10.local_arrival
    dep = {r.unique_identifier: r for r in fl.effective_departures(f).collect()}
    assert dep["XA-2-20240410-AAA-CCC"].effective_local_departure == created
    assert dep["XB-6"].effective_local_actual_departure == dep["XB-6"].local_departure


def test_status_and_country_reports(spark, f):
    ap = hand_airports(spark)
    assert rows(fl.flights_by_status(f)) == [("CX", 1), ("DY", 1), ("EY", 1), ("OT", 2), (None, 1)]
    assert rows(fl.flights_by_country(f, ap)) == [("Norland", 3), ("Sudland", 2), (None, 1)]
    assert rows(fl.delay_by_country(f, ap)) == [("Norland", 3, 12.5), (None, 1, 0.0), ("Sudland", 2, -15.0)]
    assert rows(fl.status_by_country(f, ap)) == [
        ("Norland", "CX", 1),
        ("Norland", "DY", 1),
        ("Norland", "OT", 1),
        ("Sudland", "EY", 1),
        ("Sudland", None, 1),
        (None, "OT", 1),
    ]
    assert rows(fl.delay_by_country_season(f, ap)) == [
        ("Norland", "Invierno", 2, 12.5),
        ("Norland", "Primavera", 1, None),
        ("Sudland", "Verano", 2, -15.0),
        (None, "Otoño", 1, 0.0),
    ]


def test_update_cadence(spark, f):
    got = rows(fl.update_cadence_by_airport(f, hand_airports(spark)))
    assert got == [("AAA", "Alpha", "Norland", 2, 6 * HOUR_US + HOUR_US // 2), ("BBB", "Beta", "Sudland", 1, 12 * HOUR_US)]


def test_identifier_checks(spark, f):
    flags = {r.unique_identifier: r.is_consistent for r in fl.identifier_consistency(f).collect()}
    assert flags == {
        "XA-1-20240115-AAA-BBB": 1,
        "XA-2-20240410-AAA-CCC": 1,
        "XA-5-20241201-AAA-BBB": 1,
        "XB-3-20240720-BBB-AAA": 0,
        "XZ-4-20241005-ZZZ-AAA": 0,
        "XB-6": 0,
    }
    short = [r for r in fl.identifier_consistency(f).collect() if r.unique_identifier == "XB-6"][0]
    assert (short.id_date_flight, short.id_departure_airport, short.id_arrival_airport) == ("", "", "")
    assert rows(fl.inconsistent_flight_count(f)) == [(3,)]
    assert rows(fl.inconsistent_by_airline(f, hand_airlines(spark))) == [("Blue", 2), (None, 1)]
