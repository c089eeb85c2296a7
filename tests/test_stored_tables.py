"""Tables built up from a log: deliveries append once, and a changed log starts a new table."""

from __future__ import annotations

from snaptrail.plans import jobs
from snaptrail.plans.delivery import extend_history
from snaptrail.plans.models import delay_prediction_model
from snaptrail.sources.sinks import VersionedTable
from tests.helpers import as_multiset, hand_flights


def test_history_appends_only_new_rows(spark, out_dir):
    base, delivery, path = hand_flights(spark, [1, 2, 2, 5]), hand_flights(spark, [2, 6, 6]), f"{out_dir}/history"
    expected = as_multiset(hand_flights(spark, [1, 2, 5, 6]).collect())
    for _ in range(2):
        assert as_multiset(extend_history(spark, path, base, delivery).collect()) == expected
    parts = [VersionedTable(spark, path).read_between(v - 1, v + 1).count() for v in (1, 2, 3)]
    assert parts == [3, 1, 0]


def test_changed_log_is_read_again(spark, out_dir, tmp_path):
    folder = str(tmp_path)
    hand_flights(spark, [6]).write.parquet(f"{folder}/snapshot_delta.parquet")
    hand_flights(spark, [1]).write.parquet(f"{folder}/flight_snapshots.parquet")
    assert jobs.build_snapshot_history(spark, folder).count() == 2
    assert jobs.upsert_latest_state(spark, folder).count() == 2
    hand_flights(spark, [4, 7]).write.mode("append").parquet(f"{folder}/flight_snapshots.parquet")
    assert jobs.build_snapshot_history(spark, folder).count() == 4
    assert jobs.upsert_latest_state(spark, folder).count() == 4


def test_delay_model_without_earlier_flights(spark):
    assert delay_prediction_model(hand_flights(spark).limit(0)).count() == 0
