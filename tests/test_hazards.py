"""Cases where the obvious code gives a different answer: NULLs, ties, rounding, clocks, dimensions."""

from __future__ import annotations

from pyspark.sql import functions as F

from snaptrail.columns import AIRPORTS_SCHEMA
from snaptrail.operators.latest import latest_per_key
from snaptrail.plans import flights as fl
from tests.helpers import hand_airports, hand_flights, snapshot, snapshots


def test_ties_pick_the_same_winner_under_any_partitioning(spark):
    a = snapshot(unique_identifier="K", updated_at="2024-01-01 10:00:00", arrival_status="OT", delay_mins=1)
    b = snapshot(unique_identifier="K", updated_at="2024-01-01 10:00:00", arrival_status="DY", delay_mins=30)
    winners = set()
    for order in ([a, b], [b, a]):
        for parts in (1, 2, 5):
            df = snapshots(spark, order * 3).repartition(parts)
            winners.add(tuple(fl.latest_state(df).collect()[0]))
    assert len(winners) == 1
    # Ties are broken on the other columns in table order: delay_mins comes
    # before arrival_status, and 30 > 1 makes the DY row the later one.
    assert winners.pop()[9] == "DY"


def test_profile_with_no_repeated_flight_and_empty_input(spark):
    assert [tuple(r) for r in fl.flight_log_profile(hand_flights(spark, [4, 7, 10])).collect()] == [(3, 3, 0)]
    empty = hand_flights(spark).limit(0)
    assert [tuple(r) for r in fl.flight_log_profile(empty).collect()] == [(0, 0, 0)]
    assert [tuple(r) for r in fl.inconsistent_flight_count(empty).collect()] == [(0,)]
    assert fl.latest_flights(empty).count() == 0
    assert fl.flights_by_status(empty).count() == 0


def test_null_identifiers_form_one_flight(spark):
    rows = [
        snapshot(updated_at="2024-01-01 00:00:00", arrival_status="OT", departure_airport="AAA"),
        snapshot(updated_at="2024-01-02 00:00:00", arrival_status="DY", departure_airport="AAA"),
    ]
    df = snapshots(spark, rows)
    assert [tuple(r) for r in fl.flight_log_profile(df).collect()] == [(2, 0, 0)]
    assert fl.two_snapshot_flights(df).count() == 0
    assert fl.latest_flights(df).count() == 1
    assert [tuple(r) for r in fl.flights_by_status(df).collect()] == [("DY", 1)]
    assert [tuple(r) for r in fl.flights_by_country(df, hand_airports(spark)).collect()] == [("Norland", 0)]


def _delays(spark, values):
    rows = [
        snapshot(unique_identifier=f"F{i}", departure_airport="AAA", updated_at="2024-01-01 00:00:00", delay_mins=v)
        for i, v in enumerate(values)
    ]
    return fl.delay_by_country(snapshots(spark, rows), hand_airports(spark)).collect()[0].delay_medio


def test_mean_rounds_half_away_from_zero_exactly(spark):
    assert _delays(spark, [1] * 199 + [2]) == 1.01  # 201 / 200 = 1.005
    assert _delays(spark, [1] * 148 + [0] * 151) == 0.49  # 148 / 299 = 0.49498...
    assert _delays(spark, [-1] * 199 + [-2]) == -1.01
    assert _delays(spark, [0, 0, None]) == 0.0


def test_gaps_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        rows = [
            snapshot(unique_identifier="K", departure_airport="AAA", updated_at="2024-03-31 00:00:00"),
            snapshot(unique_identifier="K", departure_airport="AAA", updated_at="2024-03-31 06:00:00"),
        ]
        gaps = fl.snapshot_version_gaps(snapshots(spark, rows)).collect()
        assert [g.gap_us for g in gaps] == [6 * 3_600_000_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_null_airline_is_inconsistent_not_null(spark):
    rows = [snapshot(unique_identifier="XA-1-20240115-AAA-BBB", departure_airport="AAA", arrival_airport="BBB",
                     local_departure="2024-01-15 10:00:00", created_at="2024-01-15 00:00:00",
                     updated_at="2024-01-15 01:00:00")]
    assert fl.identifier_consistency(snapshots(spark, rows)).collect()[0].is_consistent == 0


def test_duplicated_dimension_key_multiplies_rows(spark):
    airports = spark.createDataFrame(
        [("AAA", "Alpha", "Norland"), ("AAA", "Alpha bis", "Norland"), ("BBB", "Beta", "Sudland")], AIRPORTS_SCHEMA
    )
    counts = dict(tuple(r) for r in fl.flights_by_country(hand_flights(spark), airports).collect())
    assert counts["Norland"] == 6


def test_latest_is_idempotent_and_drops_nothing_but_older_rows(spark):
    df = hand_flights(spark)
    once = latest_per_key(df, "unique_identifier", "updated_at")
    twice = latest_per_key(once, "unique_identifier", "updated_at")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.where(F.col("unique_identifier").isNull()).count() == 0
