"""The streamed latest state equals the batch latest state, across compactions, restarts and late rows.

The snapshot rows here are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from snaptrail.columns import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from snaptrail.plans.flights import flights_by_status, latest_state
from snaptrail.streaming import reports
from snaptrail.streaming.latest_state import LatestStateStream
from tests.helpers import as_multiset, snapshot, snapshots


def _deliveries() -> list[list[tuple]]:
    """Five deliveries; later ones carry newer, older (late), tied and repeated rows, and NULL keys."""
    out = []
    for d in range(5):
        rows = []
        for i in range(40):
            key = None if i == 0 else f"XA-{i}-20240101-AAA-BBB"
            hour = (d * 7 + i * 3) % 24
            status = ["OT", "DY", "CX", None][(d + i) % 4]
            rows.append(
                snapshot(
                    unique_identifier=key,
                    airline_code="XA",
                    arrival_status=status,
                    delay_mins=(d * 11 + i) % 37 - 5,
                    updated_at=f"2024-01-0{1 + (d + i) % 3} {hour:02d}:00:00",
                )
            )
        rows.append(rows[5])
        rows.append(snapshot(unique_identifier="XA-7-20240101-AAA-BBB", arrival_status="ZZ", updated_at=None))
        out.append(rows)
    return out


def _run(spark, landing, run, compact_every):
    report = reports.status_counts_report(spark, f"{run}/status_counts")
    job = LatestStateStream(
        spark, f"{run}/checkpoint", f"{run}/state", "unique_identifier", "updated_at", [report], compact_every
    )
    stream = spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing)
    job.start(stream).awaitTermination()
    return job, report


def test_streamed_state_and_report_match_batch_results(spark):
    root = tempfile.mkdtemp(prefix="snaptrail-stream-")
    landing = os.path.join(root, "landing")
    deliveries = _deliveries()
    everything = []
    for n, rows in enumerate(deliveries):
        everything += rows
        snapshots(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        if n == 2:
            # A restart in the middle: the same checkpoint picks up only the new files.
            _run(spark, landing, os.path.join(root, "run"), compact_every=2)
    job, report = _run(spark, landing, os.path.join(root, "run"), compact_every=2)

    expected = latest_state(snapshots(spark, everything)).select(*SNAPSHOT_COLUMNS).collect()
    assert as_multiset(job.current().select(*SNAPSHOT_COLUMNS).collect()) == as_multiset(expected)
    assert job._base().finished_versions(), "a compaction ran"

    counts = flights_by_status(snapshots(spark, everything)).collect()
    assert as_multiset(reports.status_counts(report).collect()) == as_multiset(counts)
