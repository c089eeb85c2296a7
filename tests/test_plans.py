"""The physical plans are the ones wanted at scale."""

from __future__ import annotations

import pytest

from snaptrail.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_is_reduced_before_the_shuffle(spark, sf001):
    text = plan(jobs.latest_flights(spark, sf001))
    assert "WindowGroupLimit" in text
    assert text.index("WindowGroupLimit") != text.rindex("WindowGroupLimit")


def test_dimensions_are_broadcast_and_columns_pruned(spark, sf001):
    text = plan(jobs.delay_by_country(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<airport_code:string,country:string>" in text


def test_point_in_time_filter_reaches_the_scan(spark, sf001):
    text = plan(jobs.snapshot_as_of(spark, sf001))
    assert "PushedFilters: [IsNotNull(updated_at), LessThanOrEqual(updated_at" in text


@pytest.mark.parametrize(
    "name",
    ["delay_by_country", "update_cadence_by_airport", "column_change_profile", "ingest_status_files",
     "quality_audit_report", "delta_row_classes", "approx_gap_quantiles_by_airport", "stratified_flight_sample"],
)
def test_no_python_in_the_plan(spark, sf001, out_dir, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_delivered_lines_are_numbered_without_a_shuffle_of_the_lines(spark, tmp_path):
    # A made-up two-line file; only the plan's shape matters here.
    (tmp_path / "a.csv").write_text("x\ny\n", encoding="utf-8")
    from snaptrail.sources.feed import read_status_files

    text = plan(read_status_files(spark, str(tmp_path)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_intervals_shuffle_whole_rows_once(spark, sf001):
    from snaptrail.plans.flights import snapshot_validity_intervals

    text = plan(snapshot_validity_intervals(spark.read.parquet(f"{sf001}/flight_snapshots.parquet")))
    assert text.count("Exchange hashpartitioning") == 1


def test_repeats_are_counted_by_hash_before_whole_rows_are_grouped(spark, sf001):
    text = plan(jobs.repeated_snapshot_rows(spark, sf001))
    assert "BroadcastHashJoin" in text and "hashpartitioning(__mark" in text


def test_reports_over_a_stored_latest_state_reduce_nothing(spark, sf001):
    from snaptrail.plans import runs

    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("flight_snapshots", "flight_snapshots", "airports", "airlines")]
    built = runs._analyses(*tables)
    for name in ("latest_flights", "effective_times", "delay_by_country_season", "inconsistent_by_airline"):
        assert "Window" not in plan(built[name]())


def test_merging_a_delivery_leaves_other_states_unshuffled(spark):
    """Made-up states; the one whose key the delivery lacks passes by the window."""
    from snaptrail.operators.merge import upsert_latest

    state = spark.createDataFrame([("a", 1, "x"), ("b", 1, "x"), (None, 1, "x")], "k string, v int, s string")
    merged = upsert_latest(state, spark.createDataFrame([("a", 2, "y"), (None, 0, "y"), ("c", 1, "y")], state.schema), "k", "v")
    assert {tuple(r) for r in merged.collect()} == {("a", 2, "y"), ("b", 1, "x"), (None, 1, "x"), ("c", 1, "y")}
    assert "LeftAnti" in plan(merged)


def test_tied_rows_that_differ_by_the_place_of_a_null_count(spark):
    from snaptrail.operators.quality import tied_latest_versions

    rows = [("a", 1, 5, None), ("a", 1, None, 5), ("b", 1, 5, None), ("b", 1, 5, None), ("c", 1, 5, 5), ("c", 1, 6, 5), ("c", 2, 5, 5)]
    ties = tied_latest_versions(spark.createDataFrame(rows, "k string, v int, x int, y int"), "k", "v")
    assert [r["k"] for r in ties.collect()] == ["a"]
