"""Next departures, chains of delay, and restated monthly reports, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from snaptrail.operators.following import next_within
from snaptrail.plans.flights import monthly_delay_by_country
from snaptrail.plans.restatement import monthly_report, restate_monthly_report
from snaptrail.plans.trends import country_excess_delay, season_status_shares
from snaptrail.plans.turnarounds import delay_origin_flights, turnaround_delay_chain
from tests.helpers import as_multiset, hand_airports, snapshot, snapshots

DAY_US = 86_400_000_000


def flight(name, origin, target, leaves, lands, delay, departure_delay=None, airline="XA", **more):
    day = "2024-03-01 "
    return snapshot(
        unique_identifier=name,
        airline_code=airline,
        departure_airport=origin,
        arrival_airport=target,
        local_departure=day + leaves if leaves else None,
        local_arrival=day + lands,
        local_actual_arrival=day + lands,
        delay_mins=delay,
        departure_delay=departure_delay,
        updated_at="2024-03-02 00:00:00",
        **more,
    )


CHAIN = [
    flight("a", "AAA", "BBB", "06:00", "07:00", 30, 0),
    flight("b", "BBB", "CCC", "07:00", "09:00", 50, 20),  # leaves the minute that a lands
    flight("b2", "BBB", "CCC", "07:00", "09:30", 10, 5),  # same time, later name
    flight("c", "CCC", "AAA", "10:00", "12:00", 40, 60),  # follows b and b2
    flight("d", "AAA", "BBB", "13:00", "14:00", -5, -3),  # on time: c's delay ends here
    flight("other", "BBB", "AAA", "07:30", "08:30", 15, 90, airline="XB"),
    flight("round", "DDD", "DDD", "15:00", "14:00", 9, 9),  # would follow itself
]


def test_turnarounds_by_hand(spark):
    day = dt.date(2024, 3, 1)
    found = turnaround_delay_chain(snapshots(spark, CHAIN))
    assert as_multiset(found.collect()) == as_multiset(
        [("BBB", day, 1, 30, 20, 20 / 30), ("CCC", day, 2, 60, 60, 1.0), ("AAA", day, 1, 40, 0, 0.0)]
    )


def test_delay_origins_by_hand(spark, out_dir):
    found = delay_origin_flights(spark, out_dir, snapshots(spark, CHAIN))
    assert as_multiset(found.collect()) == [("a", 2, 70), ("b2", 1, 10)]


def test_long_chain_ends(spark, out_dir):
    hops = [
        flight(f"f{i:02}", f"P{i}", f"P{i + 1}", f"{i // 3:02}:{i % 3 * 20:02}", f"{i // 3:02}:{i % 3 * 20 + 10:02}", 7, 5)
        for i in range(60)
    ]
    assert [tuple(r) for r in delay_origin_flights(spark, out_dir, snapshots(spark, hops)).collect()] == [("f00", 59, 295)]
    assert delay_origin_flights(spark, out_dir, snapshots(spark, [])).collect() == []


def test_next_within_equals_all_pairs(spark):
    rng = random.Random(5)
    start = dt.datetime(1969, 12, 30)

    def made(n):
        return [(rng.choice("xy"), f"{i:03}", start + dt.timedelta(hours=rng.randrange(150)), i) for i in range(n)]

    events, candidates = made(150), made(40)
    schema = "k string, name string, at timestamp_ntz, event int"
    found = next_within(spark.createDataFrame(events, schema), spark.createDataFrame(candidates, schema), ["k"], "name", "at", ["event"], DAY_US)
    expected = []
    for k, name, at, _ in events:
        later = [(c[2], c[1]) for c in candidates if c[0] == k and c[1] != name and at <= c[2] <= at + dt.timedelta(days=1)]
        if later:
            expected.append((name, min(later)[1]))
    assert sorted((r.event.name, r.next.name) for r in found.collect()) == sorted(expected)


def test_status_shares_and_excess_by_hand(spark):
    def row(name, airport, month, status, delay, airline="XA"):
        return snapshot(
            unique_identifier=name, airline_code=airline, departure_airport=airport,
            local_departure=f"2024-{month:02}-10 08:00:00", arrival_status=status, delay_mins=delay,
        )

    rows = snapshots(spark, [row("1", "AAA", 1, "OT", 0), row("2", "AAA", 1, "CX", None), row("3", "AAA", 7, "OT", 10), row("4", "BBB", 1, "DY", 40)])
    airports = hand_airports(spark)
    assert as_multiset(season_status_shares(rows, airports).collect()) == as_multiset(
        [
            ("Norland", "Invierno", "OT", 1, 0.5, 2 / 3, 0.5 - 2 / 3),
            ("Norland", "Invierno", "CX", 1, 0.5, 1 / 3, 0.5 - 1 / 3),
            ("Norland", "Verano", "OT", 1, 1.0, 2 / 3, 1 / 3),
            ("Norland", "Verano", "CX", 0, 0.0, 1 / 3, -1 / 3),
            ("Sudland", "Invierno", "DY", 1, 1.0, 1.0, 0.0),
        ]
    )
    assert as_multiset(country_excess_delay(rows, airports).collect()) == as_multiset(
        [("Norland", 2, 5.0, 15.0, -10.0), ("Sudland", 1, 40.0, 20.0, 20.0)]
    )


def test_restated_report_equals_a_new_one(spark, out_dir):
    airports = hand_airports(spark)
    history = snapshots(spark, CHAIN)
    moved = flight("a", "BBB", "AAA", "06:00", "07:00", 99)[:11] + snapshot(updated_at="2024-03-05 00:00:00")[11:]
    delivery = snapshots(spark, [moved, flight("new", "AAA", "BBB", "06:00", "07:00", None), CHAIN[1]])
    first = restate_monthly_report(spark, out_dir, history, delivery, airports).collect()
    assert {(r.country, r.old_vuelos, r.new_vuelos) for r in first} == {("Norland", 2, 2), ("Sudland", 4, 5)}
    both = history.union(delivery)
    expected = as_multiset(monthly_delay_by_country(both, airports).collect())
    assert as_multiset(monthly_report(spark, out_dir).collect()) == expected
    # Merged again, under its own number or as the next delivery, it changes nothing.
    assert as_multiset(restate_monthly_report(spark, out_dir, history, delivery, airports).collect()) == as_multiset(first)
    assert restate_monthly_report(spark, out_dir, both, delivery, airports, number=2).collect() == []
    assert as_multiset(monthly_report(spark, out_dir).collect()) == expected
