"""Every query that has a reference SQL statement returns exactly its rows, on two sample folders."""

from __future__ import annotations

import os
from importlib import resources

import pytest

from snaptrail.plans import jobs, reference_sql
from tests.helpers import assert_same_rows, duck

NAMES = sorted(
    p.name[:-4] for p in resources.files("snaptrail.plans").iterdir() if p.name.endswith(".sql")
)
SLOW = {"flight_report_run", "daily_load"}


@pytest.fixture(scope="module")
def folders(data_dir):
    found = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folders, out_dir, name):
    assert hasattr(jobs, name), name
    for folder in folders[:1] if name in SLOW else folders:
        assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder), reference_sql(name))


HISTORY = [
    "flight_change_log",
    "status_dwell_times",
    "update_cadence_by_airport",
    "snapshot_version_gaps",
    "column_change_profile",
    "status_transitions",
    "snapshot_sessions",
    "compact_history",
    "snapshot_validity_intervals",
    "events_gap_by_type",
]


@pytest.mark.parametrize("name", HISTORY)
def test_history_queries_split_hot_keys_exactly(spark, folders, out_dir, name):
    """With tiny thresholds every repeated key is hot and cut into many pieces; results stay exact."""
    spark.conf.set("snaptrail.skew.hotKeyRows", "3")
    spark.conf.set("snaptrail.skew.rowsPerPiece", "2")
    try:
        for folder in folders:
            assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder), reference_sql(name))
    finally:
        spark.conf.unset("snaptrail.skew.hotKeyRows")
        spark.conf.unset("snaptrail.skew.rowsPerPiece")
