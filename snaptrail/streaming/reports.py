"""Reports kept up to date from a latest-state stream by retraction.

Each report holds additive partial sums per group in a small versioned table.
For the flights a batch changed, the old rows' contribution is subtracted and
the new rows' added, so work per batch grows with the changed flights, not
with the whole state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.numeric import div_half_away
from snaptrail.operators.dimensions import enrich, small_enough_to_broadcast
from snaptrail.sources.sinks import VersionedTable


class AdditiveReport:
    """Per-group sums of ``measures`` over the latest rows, maintained by retraction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: Sequence[str],
        measures: dict[str, Column],
        prepare=None,
    ) -> None:
        self.spark = spark
        self.table = VersionedTable(spark, path)
        self.by = list(by)
        self.measures = measures
        self.prepare = prepare or (lambda df: df)

    def _sums(self, rows: DataFrame, sign: int) -> DataFrame:
        prepared = self.prepare(rows)
        return prepared.groupBy(*self.by).agg(
            *[(F.coalesce(F.sum(expr), F.lit(0)) * F.lit(sign)).cast("decimal(38,0)").alias(name) for name, expr in self.measures.items()]
        )

    def __call__(self, old_rows: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        delta = self._sums(new_rows, 1).unionByName(self._sums(old_rows, -1))
        try:
            delta = self.table.read(before=version).unionByName(delta)
        except FileNotFoundError:
            pass
        names = list(self.measures)
        total = delta.groupBy(*self.by).agg(*[F.sum(n).cast("decimal(38,0)").alias(n) for n in names])
        self.table.write(total, version)

    def read(self) -> DataFrame:
        return self.table.read()


def status_counts_report(spark: SparkSession, path: str) -> AdditiveReport:
    """Number of latest rows per arrival status."""
    return AdditiveReport(spark, path, ["arrival_status"], {"n": F.lit(1)})


def status_counts(report: AdditiveReport) -> DataFrame:
    out = report.read().where(F.col("n") != 0)
    return out.select("arrival_status", F.col("n").cast("bigint").alias("total_vuelos"))


def delay_by_country_report(spark: SparkSession, path: str, airports: DataFrame) -> AdditiveReport:
    """Per departure country: joined latest rows with a key, and the delay sum and count.

    The airports' size is checked once here, not in every micro-batch.
    """
    small = small_enough_to_broadcast(airports)

    def prepare(rows: DataFrame) -> DataFrame:
        return enrich(
            rows, airports, "departure_airport", "airport_code", [("country", "country")], broadcast=small
        )

    return AdditiveReport(
        spark,
        path,
        ["country"],
        {
            "rows": F.lit(1),
            "flights": F.when(F.col("unique_identifier").isNotNull(), 1).otherwise(0),
            "delay_sum": F.col("delay_mins"),
            "delay_n": F.when(F.col("delay_mins").isNotNull(), 1).otherwise(0),
        },
        prepare,
    )


def delay_by_country(report: AdditiveReport) -> DataFrame:
    out = report.read().where(F.col("rows") != 0)
    return out.select(
        "country",
        F.col("flights").cast("bigint").alias("total_vuelos"),
        div_half_away(F.col("delay_sum"), F.col("delay_n"), 2).alias("delay_medio"),
    ).orderBy(F.desc_nulls_last("delay_medio"), F.asc_nulls_last("country"))
