"""How delays spread from a flight to the airline's next departure at the airport where it lands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.columns import FLIGHT_KEY as KEY
from snaptrail.operators.following import follow_links, next_within
from snaptrail.plans.flights import latest_state

_DAY_US = 24 * 3600 * 1_000_000


def next_departures(flights: DataFrame) -> DataFrame:
    """Every flight that landed, as ``event``, with the airline's next departure there within a day, as ``next``."""
    latest = latest_state(flights.where(F.col(KEY).isNotNull())).where(F.col("airline_code").isNotNull())
    landed = latest.where(
        F.col("arrival_airport").isNotNull()
        & F.col("local_arrival").isNotNull()
        & F.col("local_actual_arrival").isNotNull()
        & F.col("delay_mins").isNotNull()
    ).select(
        KEY,
        "airline_code",
        F.col("arrival_airport").alias("airport"),
        F.col("local_arrival").alias("at"),
        "delay_mins",
        F.coalesce(F.col("local_arrival") <= F.col("local_departure"), F.lit(False)).alias("lands_before_departure"),
    )
    left = latest.where(
        F.col("departure_airport").isNotNull() & F.col("local_departure").isNotNull() & F.col("departure_delay").isNotNull()
    ).select(
        KEY, "airline_code", F.col("departure_airport").alias("airport"), F.col("local_departure").alias("at"), "departure_delay"
    )
    return next_within(landed, left, ["airline_code", "airport"], KEY, "at", ["departure_delay"], _DAY_US)


def _late(minutes: Column) -> Column:
    return F.greatest(minutes, F.lit(0)).cast("bigint")


def _carried() -> Column:
    """Minutes of an arrival's delay that its next departure still has."""
    return _late(F.least("event.delay_mins", "next.departure_delay"))


def turnaround_delay_chain(flights: DataFrame) -> DataFrame:
    """Per airport and day: arrivals with a next departure, their delay, and how much of it that departure still has."""
    totals = next_departures(flights).groupBy(
        F.col("event.airport").alias("arrival_airport"), F.to_date("event.at").alias("arrival_date")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("turnarounds"),
        F.sum(_late(F.col("event.delay_mins"))).alias("arrival_delay"),
        F.sum(_carried()).alias("carried_delay"),
    )
    share = F.when(F.col("arrival_delay") > 0, F.col("carried_delay") / F.col("arrival_delay"))
    return totals.withColumn("carried_share", share)


def delay_origin_flights(spark: SparkSession, path: str, flights: DataFrame) -> DataFrame:
    """Late flights that no late flight preceded, with the later flights their delay reaches and the minutes passed on.

    A flight said to land before it departs passes nothing on, so chains never
    run in circles.  The chains are built up in the table at ``path``.
    """
    links = next_departures(flights).where(
        (F.col("event.delay_mins") > 0) & (F.col("next.departure_delay") > 0) & ~F.col("event.lands_before_departure")
    )
    steps = links.select(F.col(f"event.{KEY}").alias("start"), F.col(f"next.{KEY}").alias("end"), _carried().alias("amount"))
    return follow_links(spark, f"{path}/chains", steps).select(
        F.col("start").alias(KEY), F.col("links").alias("flights_reached"), F.col("amount").alias("carried_delay")
    )
