"""Continuously maintained latest state of a snapshot stream, and reports derived from it.

The per-flight state is a streaming aggregation: the ``max`` of a struct that
compares like history order, so Spark's state store (kept in the query's
checkpoint) holds each flight's newest row, and late rows that are newer in
history order still win.  In update mode every micro-batch emits the flights
whose state changed, each with its new latest row.

A ``foreachBatch`` sink appends those rows as the batch's part of a change
table (version = batch id + 1, so a batch replayed after a restart writes
nothing), so a batch writes only what it changed.  The current state is the
latest row per flight over a compacted base and the parts after it; every
``compact_every`` batches the base is rewritten, which bounds the parts a read
scans.  Reports are maintained incrementally: the sink looks up the previous
state of just the changed flights, retracts their old contribution and adds
the new one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaptrail.functions.order import order_key, tiebreak_columns
from snaptrail.operators.latest import latest_per_key
from snaptrail.sources.sinks import VersionedTable

# A report receives the previous and the new rows of the flights changed by a
# batch (previous rows only for flights that had a state) and the batch id.
Report = Callable[[DataFrame, DataFrame, int], None]


@dataclass
class LatestStateStream:
    """Where a latest-state stream keeps its checkpoint and tables."""

    spark: SparkSession
    checkpoint: str
    state_path: str
    key: str
    version: str
    reports: Sequence[Report] = field(default_factory=list)
    compact_every: int = 20

    def _parts(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.state_path}/changes")

    def _base(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.state_path}/base")

    def _rows_before(self, version: int | None = None) -> DataFrame | None:
        """Stored rows that can be a flight's state before ``version`` (None: now).

        They are the newest compacted base below ``version`` and the parts after it.
        """
        base = self._base()
        below = [v for v in base.finished_versions() if version is None or v < version]
        base_version = max(below) if below else None
        pieces = []
        if base_version is not None:
            pieces.append(base.read(before=base_version + 1))
        parts = self._parts().read_between(after=base_version, before=version)
        if parts is not None:
            pieces.append(parts)
        if not pieces:
            return None
        return pieces[0] if len(pieces) == 1 else pieces[0].unionByName(pieces[1])

    def current(self, before: int | None = None) -> DataFrame:
        """The latest state of every flight, as stored now or before version ``before``."""
        rows = self._rows_before(before)
        if rows is None:
            raise FileNotFoundError(f"no state stored at {self.state_path}")
        return latest_per_key(rows, self.key, self.version)

    def _merge(self, changed: DataFrame, batch_id: int) -> None:
        # The batch's rows feed the change part and every report; keep them
        # rather than re-running the micro-batch for each use.
        changed = changed.persist()
        try:
            self._merge_rows(changed, batch_id)
        finally:
            changed.unpersist()

    def _merge_rows(self, changed: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        earlier = self._rows_before(version) if self.reports else None
        new_rows = self._parts().write(changed, version)
        if self.reports:
            if earlier is None:
                old_rows = new_rows.limit(0)
            else:
                keys = changed.select(F.col(self.key).alias("__ck"))
                touched = earlier.join(keys, earlier[self.key].eqNullSafe(F.col("__ck")), "left_semi")
                old_rows = latest_per_key(touched, self.key, self.version)
            for report in self.reports:
                report(old_rows, new_rows, batch_id)
        if version % self.compact_every == 0:
            self._base().write(self.current(before=version + 1), version)

    def start(self, stream: DataFrame, trigger_once: bool = True) -> StreamingQuery:
        """Start the query; with ``trigger_once`` it processes what is available and stops."""
        cols = stream.columns
        ties = tiebreak_columns(stream, self.key, self.version)
        newest = stream.groupBy(self.key).agg(
            F.max(F.struct(order_key(self.version, ties).alias("o"), F.struct(*cols).alias("r"))).alias("__m")
        )
        rows = newest.select("__m.r.*")
        writer = (
            rows.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(lambda df, batch_id: self._merge(df, batch_id))
        )
        if trigger_once:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def current_state(stream: LatestStateStream) -> DataFrame:
    """The latest state kept by ``stream``'s tables."""
    return stream.current()
