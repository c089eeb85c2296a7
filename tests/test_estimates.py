"""Queries whose result is an estimate, a sample or a model, checked against exact brute-force answers.

Sketch results are held to their error bounds against exact counts and ranks;
the sample is checked for stratum sizes, whole histories and repeatability;
the models are scored on the flights they did not train on.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from snaptrail.columns import SNAPSHOT_COLUMNS
from snaptrail.operators.dimensions import enrich
from snaptrail.operators.sampling import choose_keys, key_uniform
from snaptrail.plans import audit, jobs
from snaptrail.plans.flights import latest_state
from snaptrail.sources import tables as tb
from tests.helpers import as_multiset, duck, snapshot, snapshots


@pytest.fixture(scope="module")
def folders(data_dir):
    found = [os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


def test_distinct_flights_per_day_within_five_percent(spark, folders):
    for folder in folders:
        got = {r["update_date"]: r["approx_flights"] for r in jobs.approx_distinct_flights_by_day(spark, folder).collect()}
        exact = dict(
            duck(folder)
            .execute(
                "SELECT CAST(updated_at AS DATE), count(DISTINCT unique_identifier) FROM flight_snapshots "
                "WHERE updated_at IS NOT NULL AND unique_identifier IS NOT NULL GROUP BY 1"
            )
            .fetchall()
        )
        assert set(got) == set(exact), folder
        for day, n in exact.items():
            allowed = 1 if n < 20 else 0.05 * n
            assert abs(got[day] - n) <= allowed, (folder, day, got[day], n)


def _rank_range(values: list[int], v: int) -> tuple[int, int]:
    """1-based ranks that ``v`` occupies among ``values`` in ascending order."""
    below = sum(1 for x in values if x < v)
    at = sum(1 for x in values if x == v)
    return below + 1, below + at


def test_delay_quantiles_have_ranks_within_one_percent(spark, folders):
    for folder in folders:
        flights, airports = tb.flights(spark, folder), tb.airports(spark, folder)
        joined = enrich(latest_state(flights), airports, "departure_airport", "airport_code", [("country", "country")])
        delays: dict = {}
        for r in joined.where(F.col("delay_mins").isNotNull()).select("country", "delay_mins").collect():
            delays.setdefault(r["country"], []).append(r["delay_mins"])
        got = jobs.approx_delay_quantiles_by_country(spark, folder).collect()
        assert {r["country"] for r in got} == set(delays), folder
        for r in got:
            values = delays[r["country"]]
            n = len(values)
            assert r["flights_with_delay"] == n
            for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
                target = math.ceil(q * n)
                lo, hi = _rank_range(values, r[name])
                assert lo <= hi, (folder, r["country"], name)
                assert lo - 0.01 * n <= target <= hi + 0.01 * n, (folder, r["country"], name, r[name])


def test_frequent_routes_match_exact_counts(spark, folders):
    for folder in folders:
        con = duck(folder)
        total = con.execute("SELECT count(*) FROM flight_snapshots").fetchone()[0]
        exact = {
            (d, a): c
            for d, a, c in con.execute(
                "SELECT departure_airport, arrival_airport, count(*) FROM flight_snapshots GROUP BY ALL"
            ).fetchall()
        }
        got = {(r[0], r[1]): r[2] for r in jobs.frequent_routes_approx(spark, folder).collect()}
        for route, c in exact.items():
            if c >= 0.01 * total:
                assert route in got, (folder, route)
            if c < 0.009 * total:
                assert route not in got, (folder, route)
        for route, c in got.items():
            assert abs(c - exact[route]) <= 0.001 * total, (folder, route)


def _sample_rows():
    """Invented flights: three airlines of 1200, 300 and 4 flights, a NULL airline, a NULL identifier, repeats."""
    rows = []
    for airline, n in [("AA", 1200), ("BB", 300), ("CC", 4), (None, 50)]:
        for i in range(n):
            key = f"{airline}-{i}-20240101-XXX-YYY"
            rows.append(snapshot(unique_identifier=key, airline_code=airline, updated_at="2024-01-01 00:00:00"))
            if i % 3 == 0:
                second = snapshot(unique_identifier=key, airline_code=airline, updated_at="2024-01-01 05:00:00")
                rows += [second, second]
    rows.append(snapshot(unique_identifier=None, airline_code="AA", updated_at="2024-01-02 00:00:00"))
    return rows


def test_stratified_sample_sizes_whole_histories_and_repeatability(spark):
    rows = _sample_rows()
    flights = snapshots(spark, rows)
    sample = audit.stratified_flight_sample(flights)
    assert sample.columns == SNAPSHOT_COLUMNS
    got = sample.collect()
    chosen = {r["unique_identifier"] for r in got}
    assert None not in chosen
    by_airline: dict = {}
    for key in chosen:
        airline = None if key.startswith("None") else key.split("-")[0]
        by_airline[airline] = by_airline.get(airline, 0) + 1
    for airline, m in [("AA", 1200), ("BB", 300), ("CC", 4), (None, 50)]:
        k = by_airline.get(airline, 0)
        assert k >= 1 and abs(k - 0.01 * m) <= max(3, 0.2 * 0.01 * m), (airline, k)
    expected = [r for r in rows if r[0] in chosen]
    assert as_multiset(got) == as_multiset(expected)
    again = audit.stratified_flight_sample(snapshots(spark, rows).repartition(7)).collect()
    assert as_multiset(again) == as_multiset(got)


def test_strata_of_any_size_give_the_keys_with_the_smallest_numbers(spark):
    sizes = {"a": 1, "b": 60, None: 700, "c": 150_000}
    strata = spark.createDataFrame([(s, n) for s, n in sizes.items()], "s string, n int")
    numbers = strata.select("s", F.explode(F.sequence(F.lit(1), "n")).alias("i"))
    keys = numbers.select(F.concat_ws("-", "s", "i").alias("k"), "s")
    chosen = {r["k"] for r in choose_keys(keys, "k", "s", 0.05, seed=3).collect()}
    numbered = keys.withColumn("u", key_uniform("k", 3)).collect()
    for stratum, n in sizes.items():
        own = sorted((r["u"], r["k"]) for r in numbered if r["s"] == stratum)
        assert {k for _, k in own} & chosen == {k for _, k in own[: max(1, round(0.05 * n))]}


def _scored_with_labels(spark, folder, name, column):
    latest = latest_state(tb.flights(spark, folder)).where(F.col("unique_identifier").isNotNull())
    return getattr(jobs, name)(spark, folder).join(latest, "unique_identifier").select(
        "unique_identifier", column, "delay_mins", "arrival_status"
    )


def test_delay_model_beats_the_median_on_later_flights(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = _scored_with_labels(spark, folder, "delay_prediction_model", "predicted_delay")
    assert scored.groupBy("unique_identifier").count().where("count > 1").count() == 0
    sched = F.coalesce("local_departure", "created_at")
    train = latest_state(tb.flights(spark, folder)).where(
        F.col("unique_identifier").isNotNull() & (sched < F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    )
    median = train.where(F.col("delay_mins").isNotNull()).agg(F.median("delay_mins")).first()[0]
    held_out = scored.where(F.col("delay_mins").isNotNull())
    errors = held_out.agg(
        F.avg(F.abs(F.col("predicted_delay") - F.col("delay_mins"))).alias("model"),
        F.avg(F.abs(F.lit(float(median)) - F.col("delay_mins"))).alias("median"),
    ).first()
    assert held_out.count() > 0
    assert errors["model"] <= 0.98 * errors["median"], errors


def test_cancellation_model_ranks_later_flights(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = os.path.join(data_dir, "sf0.01")
    scored = _scored_with_labels(spark, folder, "cancellation_risk_model", "cancel_probability")
    assert scored.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    labelled = scored.select(
        F.col("cancel_probability").alias("rawPrediction"),
        F.when(F.col("arrival_status") == "CX", 1.0).otherwise(0.0).alias("label"),
    )
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(labelled)
    assert auc >= 0.60, auc


def test_delay_anomalies_are_far_from_their_route_median(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    flagged = jobs.delay_anomaly_flights(spark, folder).collect()
    latest = {
        r["unique_identifier"]: r["delay_mins"]
        for r in latest_state(tb.flights(spark, folder)).select("unique_identifier", "delay_mins").collect()
    }
    assert len({r["unique_identifier"] for r in flagged}) == len(flagged)
    for r in flagged:
        assert latest[r["unique_identifier"]] == r["final_delay"]
        assert r["group_flights"] >= 20
        scale = max(r["route_mad"] * 1.4826, 1.0)
        assert r["robust_z"] == pytest.approx((r["final_delay"] - r["route_median_delay"]) / scale)
        assert abs(r["robust_z"]) > 3.5
        assert r["peak_delay"] >= r["final_delay"]
