"""Properties of the keep-latest operator and the counts built on it, on generated logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaptrail.operators.latest import latest_per_key
from snaptrail.plans import flights as fl
from tests.helpers import hand_airports, snapshot, snapshots

keys = st.sampled_from(["A-1-20240101-AAA-BBB", "B-2-20240102-BBB-CCC", "C-3", None])
times = st.one_of(st.none(), st.integers(0, 20).map(lambda h: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)))
rows = st.lists(
    st.builds(
        lambda k, t, s, d, a: snapshot(unique_identifier=k, updated_at=t, arrival_status=s, delay_mins=d, departure_airport=a),
        keys,
        times,
        st.sampled_from(["OT", "DY", None]),
        st.one_of(st.none(), st.integers(-20, 60)),
        st.sampled_from(["AAA", "BBB", "ZZZ", None]),
    ),
    max_size=12,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows, st.integers(1, 4))
def test_latest_is_idempotent_and_independent_of_partitioning(spark, data, parts):
    df = snapshots(spark, data)
    base = sorted(map(tuple, latest_per_key(df, "unique_identifier", "updated_at").collect()), key=repr)
    spread = latest_per_key(df.repartition(parts), "unique_identifier", "updated_at")
    assert sorted(map(tuple, spread.collect()), key=repr) == base
    again = latest_per_key(spread, "unique_identifier", "updated_at")
    assert sorted(map(tuple, again.collect()), key=repr) == base


@SETTINGS
@given(rows)
def test_report_counts_sum_to_the_flights(spark, data):
    df = snapshots(spark, data)
    flights = fl.latest_state(df).count()
    assert fl.flights_by_status(df).agg(F.sum("total_vuelos")).first()[0] in (None, flights) or flights == 0
    keyed = fl.latest_state(df).where(F.col("unique_identifier").isNotNull()).count()
    total = fl.flights_by_country(df, hand_airports(spark)).agg(F.sum("total_vuelos")).first()[0] or 0
    assert total == keyed


@SETTINGS
@given(rows)
def test_gaps_of_a_flight_sum_to_its_span(spark, data):
    df = snapshots(spark, data).where(F.col("unique_identifier").isNotNull())
    gaps = fl.snapshot_version_gaps(df).groupBy("unique_identifier").agg(F.sum("gap_us").alias("s")).collect()
    spans = {
        r[0]: r[1]
        for r in df.where(F.col("updated_at").isNotNull()).groupBy("unique_identifier").agg(
            ((F.max("updated_at").cast("timestamp") .cast("long") - F.min("updated_at").cast("timestamp").cast("long")) * 1_000_000).alias("span")
        ).collect()
    }
    for key, total in ((r[0], r[1]) for r in gaps):
        assert (total or 0) == spans.get(key, 0)
