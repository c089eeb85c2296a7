"""Keep a published monthly report true when a delivery changes flights that it already counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.columns import FLIGHT_KEY as KEY
from snaptrail.columns import FLIGHT_VERSION as VERSION
from snaptrail.columns import SNAPSHOT_COLUMNS
from snaptrail.functions.numeric import WIDE_INTEGER, div_half_away, wide_sum
from snaptrail.functions.timeparts import scheduled_departure, year_month
from snaptrail.operators.merge import touched, upsert_latest
from snaptrail.plans.flights import latest_state, with_country
from snaptrail.sources.sinks import VersionedTable

CELL = ["country", "flight_month"]
# Flights, those with a delay, and their summed delay: sums can be added and taken back, means can't.
TOTALS = ["flights", "delays", "delay_sum"]


def _month_totals(latest: DataFrame, airports: DataFrame, sign: Column) -> DataFrame:
    """Totals per departure country and scheduled month, each flight counted ``sign`` times."""
    rows = with_country(latest.withColumn("flight_month", year_month(scheduled_departure())), airports)
    return rows.groupBy(*CELL).agg(
        F.sum(sign).cast("bigint").alias("flights"),
        F.coalesce(F.sum(F.when(F.col("delay_mins").isNotNull(), sign)), F.lit(0)).cast("bigint").alias("delays"),
        F.coalesce(wide_sum(F.col("delay_mins") * sign), F.lit(0)).cast(WIDE_INTEGER).alias("delay_sum"),
    )


def _mean(prefix: str) -> Column:
    return div_half_away(f"{prefix}delay_sum", f"{prefix}delays", 2)


def restate_monthly_report(
    spark: SparkSession, path: str, history: DataFrame, delivery: DataFrame, airports: DataFrame, number: int = 1
) -> DataFrame:
    """Bring the monthly delay report at ``path`` up to date with delivery ``number``; returns the figures it changes.

    ``history`` holds all snapshots received before.  Only flights that the
    delivery touches are looked at again: their old latest rows are taken out
    of the report's totals and their new ones added.  The changed figures and
    the new report are stored under the delivery's number, so merging it again
    returns what is stored and changes nothing.  The report is first built
    from ``history`` where there is none.
    """
    report, restated = VersionedTable(spark, f"{path}/report"), VersionedTable(spark, f"{path}/restated")
    if not report.exists():
        report.write(_month_totals(latest_state(history), airports, F.lit(1)), version=number - 1)
    published = report.read(before=number)

    rows, fresh = history.select(*SNAPSHOT_COLUMNS), delivery.select(*SNAPSHOT_COLUMNS)
    old = latest_state(touched(rows, fresh, KEY))
    new = upsert_latest(old, fresh, KEY, VERSION)
    moved = old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
    moves = _month_totals(moved, airports, F.col("sign")).where("flights != 0 or delays != 0 or delay_sum != 0")
    before = published.select(*[F.col(c).alias(f"old_{c}") for c in [*CELL, *TOTALS]])
    same = F.col("country").eqNullSafe(F.col("old_country")) & F.col("flight_month").eqNullSafe(F.col("old_flight_month"))
    olds = {c: F.coalesce(f"old_{c}", F.lit(0)) for c in TOTALS}
    changed = restated.write(
        moves.join(before, same, "left").select(
            *CELL,
            *[value.cast(WIDE_INTEGER).alias(f"old_{c}") for c, value in olds.items()],
            *[(value + F.col(c)).cast(WIDE_INTEGER).alias(f"new_{c}") for c, value in olds.items()],
        ),
        version=number,
    )

    current = changed.where("new_flights > 0").select(
        *CELL, *[F.col(f"new_{c}").cast(published.schema[c].dataType).alias(c) for c in TOTALS]
    )
    cells = changed.select(*[F.col(c).alias(f"old_{c}") for c in CELL])
    report.write(published.join(cells, same, "left_anti").unionByName(current), version=number)
    figures = changed.select(
        *CELL,
        F.col("old_flights").cast("bigint").alias("old_vuelos"),
        F.col("new_flights").cast("bigint").alias("new_vuelos"),
        _mean("old_").alias("old_delay"),
        _mean("new_").alias("new_delay"),
    )
    return figures.where(
        (F.col("old_vuelos") != F.col("new_vuelos")) | ~F.col("old_delay").eqNullSafe(F.col("new_delay"))
    )


def monthly_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored report: latest flights and their mean delay by departure country and scheduled month."""
    totals = VersionedTable(spark, f"{path}/report").read()
    return totals.select(*CELL, F.col("flights").alias("total_vuelos"), _mean("").alias("delay_medio"))
