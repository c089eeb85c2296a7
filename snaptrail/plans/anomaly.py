"""Flights whose delay is unusual for their route and season.

Each flight is summarised by its final delay (latest snapshot) and the peak
delay reported over its history.  Flights are compared with the others on the
same route (departure and arrival airport) in the same season of the scheduled
departure, using robust statistics: the group's median final delay and its
median absolute deviation (MAD), both from ``percentile_approx`` sketches.  A
flight is flagged when its final delay lies more than ``threshold`` robust
standard deviations (1.4826 x MAD, at least one minute) from the median, in a
group of at least ``min_flights`` flights with a delay.  The list has one row
per flight; an airport code listed twice in the dimension contributes the
alphabetically first of its countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.columns import FLIGHT_KEY as KEY
from snaptrail.columns import SNAPSHOT_COLUMNS
from snaptrail.functions.timeparts import scheduled_departure, season_label
from snaptrail.operators.dimensions import enrich
from snaptrail.plans.flights import latest_state

GROUP = ["departure_airport", "arrival_airport", "season_year"]


def delay_anomaly_flights(
    flights: DataFrame, airports: DataFrame, threshold: float = 3.5, min_flights: int = 20
) -> DataFrame:
    rows = flights.select(*SNAPSHOT_COLUMNS).where(F.col(KEY).isNotNull())
    peaks = rows.groupBy(KEY).agg(F.max("delay_mins").alias("peak_delay"))
    latest = (
        latest_state(rows)
        .where(F.col("delay_mins").isNotNull())
        .withColumn("season_year", season_label(scheduled_departure()))
        .select(KEY, *GROUP, F.col("delay_mins").alias("final_delay"))
    )
    medians = latest.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("group_flights"),
        F.percentile_approx("final_delay", 0.5, 10_000).cast("double").alias("route_median_delay"),
    )
    on = [latest[c].eqNullSafe(medians[c]) for c in GROUP]
    with_median = latest.join(medians, on, "inner").select(latest["*"], "group_flights", "route_median_delay")
    deviation = F.abs(F.col("final_delay") - F.col("route_median_delay"))
    mads = with_median.groupBy(*GROUP).agg(F.percentile_approx(deviation, 0.5, 10_000).cast("double").alias("route_mad"))
    on = [with_median[c].eqNullSafe(mads[c]) for c in GROUP]
    scored = with_median.join(mads, on, "inner").select(with_median["*"], "route_mad")
    scale = F.greatest(F.col("route_mad") * F.lit(1.4826), F.lit(1.0))
    scored = scored.withColumn("robust_z", (F.col("final_delay") - F.col("route_median_delay")) / scale)
    flagged = scored.where((F.col("group_flights") >= min_flights) & (F.abs("robust_z") > threshold))
    flagged = flagged.join(peaks, on=KEY, how="left")
    one_country = airports.groupBy("airport_code").agg(F.min("country").alias("country"))
    labelled = enrich(flagged, one_country, "departure_airport", "airport_code", [("country", "departure_country")])
    return labelled.select(
        KEY,
        "departure_airport",
        "arrival_airport",
        "departure_country",
        "season_year",
        F.col("final_delay").cast("int"),
        F.col("peak_delay").cast("int"),
        F.col("group_flights").cast("bigint"),
        "route_median_delay",
        "route_mad",
        F.col("robust_z").cast("double"),
    )
