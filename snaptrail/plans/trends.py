"""Flight analyses over time: seasons, months, days, and how a flight's snapshots evolve.

Every function takes DataFrames and returns a lazy DataFrame.  "Latest" and
history order mean the same as in :mod:`snaptrail.plans.flights`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.columns import FLIGHT_KEY as KEY
from snaptrail.columns import FLIGHT_VERSION as VERSION
from snaptrail.columns import SNAPSHOT_COLUMNS, STATUS_CODES
from snaptrail.functions.numeric import WIDE_INTEGER, div_half_away, wide_sum
from snaptrail.functions.order import order_key, tiebreak_columns
from snaptrail.functions.timeparts import SEASONS, micros_between, scheduled_departure, year_month
from snaptrail.operators.dimensions import enrich
from snaptrail.operators.history import dwell_times, value_changes
from snaptrail.operators.latest import with_latest_values
from snaptrail.operators.summary import group_summary
from snaptrail.plans.flights import (
    COUNT,
    MEAN_DELAY,
    identifier_consistency,
    identifier_fields,
    route_rows,
    seasonal_state,
    with_country,
)

_HOUR_US = 3600 * 1_000_000


def delay_by_airline_season(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline and season of the scheduled departure: latest flights and mean delay."""
    joined = enrich(seasonal_state(flights), airlines, "airline_code", "airline_code", [("name", "name")])
    return group_summary(
        joined, ["airline_code", "name", "season_year"], COUNT, mean_of="delay_mins", mean_name=MEAN_DELAY
    )


def season_delay_effect(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per departure country: the season with the worst mean delay and the share of variation that seasons explain.

    Seasons are reduced to counts, sums and sums of squares, so a country's
    rows are never gathered; means are compared as exact fractions.
    """
    rows = seasonal_state(flights).where(F.col("delay_mins").isNotNull() & F.col("season_year").isNotNull())
    joined = with_country(rows, airports)
    delay = F.col("delay_mins").cast("bigint")
    seasons = joined.groupBy("country", "season_year").agg(
        F.count(F.lit(1)).cast(WIDE_INTEGER).alias("n"), wide_sum(delay).alias("s"), wide_sum(delay * delay).alias("q")
    )
    countries = seasons.groupBy("country").agg(
        F.collect_list(F.struct("season_year", "n", "s")).alias("seasons"),  # four at most
        F.sum("n").cast(WIDE_INTEGER).alias("n"),
        F.sum("s").cast(WIDE_INTEGER).alias("s"),
        F.sum("q").cast(WIDE_INTEGER).alias("q"),
    )

    def worst_first(a: Column, b: Column) -> Column:
        left, right = a["s"] * b["n"], b["s"] * a["n"]
        by_name = F.when(a["season_year"] < b["season_year"], -1).when(a["season_year"] > b["season_year"], 1)
        return F.when(left > right, -1).when(left < right, 1).otherwise(by_name.otherwise(0))

    def add_between(total: Column, season: Column) -> Column:
        apart = (season["s"] * F.col("n") - F.col("s") * season["n"]).cast("double")
        return total + apart * apart / season["n"].cast("double")

    ranked = countries.withColumn("seasons", F.array_sort("seasons", worst_first))
    between = F.aggregate("seasons", F.lit(0.0), add_between)
    variation = F.col("n") * F.col("q") - F.col("s") * F.col("s")
    effect = F.when(variation > 0, between / (F.col("n").cast("double") * variation.cast("double")))
    return ranked.select(
        "country",
        F.col("n").cast("bigint").alias("flights"),
        F.col("seasons")[0]["season_year"].alias("worst_season"),
        F.round(effect, 6).alias("season_effect"),
    )


def season_status_shares(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per departure country, season and arrival status: its share of the season's flights against that of all.

    A status that a country has in one season is listed with 0 in its others.
    Latest flights are counted once per country and status, with one column
    for each season, so the list of seasons and statuses needs no cross join.
    """
    joined = with_country(seasonal_state(flights), airports)
    seasons = [*[label for label, _ in SEASONS], None]
    counts = {f"s{i}": F.count_if(F.col("season_year").eqNullSafe(F.lit(s))) for i, s in enumerate(seasons)}
    statuses = joined.groupBy("country", "arrival_status").agg(*[c.alias(name) for name, c in counts.items()])
    totals = statuses.groupBy(F.col("country").alias("__country")).agg(*[F.sum(name).alias(f"all_{name}") for name in counts])
    both = statuses.join(totals, F.col("country").eqNullSafe(F.col("__country")))
    cells = [
        F.struct(F.lit(s).cast("string").alias("season_year"), F.col(f"s{i}").alias("n"), F.col(f"all_s{i}").alias("season"))
        for i, s in enumerate(seasons)
    ]

    def total(prefix: str) -> Column:
        return sum((F.col(f"{prefix}s{i}") for i in range(1, len(seasons))), F.col(f"{prefix}s0"))

    rows = both.select(
        "country", "arrival_status", (total("") / total("all_")).alias("year_share"), F.inline(F.array(*cells))
    ).where("season > 0")
    share = F.col("n") / F.col("season")
    return rows.select(
        "country",
        "season_year",
        "arrival_status",
        F.col("n").alias("total_vuelos"),
        share.alias("status_share"),
        "year_share",
        (share - F.col("year_share")).alias("share_difference"),
    )


def country_excess_delay(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per departure country: mean delay against that of the same airlines and seasons in all countries.

    Flights are first reduced to sums per country, airline and season.
    """
    joined = with_country(seasonal_state(flights).where(F.col("delay_mins").isNotNull()), airports)
    cells = joined.groupBy("country", "airline_code", "season_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), wide_sum("delay_mins").alias("s")
    )
    everywhere = cells.groupBy(F.col("airline_code").alias("__airline"), F.col("season_year").alias("__season")).agg(
        (wide_sum("s").cast("double") / F.sum("n")).alias("usual")
    )
    same = F.col("airline_code").eqNullSafe(F.col("__airline")) & F.col("season_year").eqNullSafe(F.col("__season"))
    means = cells.join(everywhere, same).groupBy("country").agg(
        F.sum("n").alias("flights"),
        (wide_sum("s").cast("double") / F.sum("n")).alias("mean_delay"),
        (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("expected_delay"),
    )
    return means.withColumn("excess_delay", F.round(F.col("mean_delay") - F.col("expected_delay"), 6))


def route_delay_trend(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Per route with at least ``min_flights`` flights and scheduled month: flights and mean delay."""
    route = ["departure_airport", "arrival_airport"]
    rows = route_rows(flights).withColumn("flight_month", year_month(scheduled_departure()))
    months = group_summary(rows, [*route, "flight_month"], COUNT, mean_of="delay_mins", mean_name=MEAN_DELAY)
    total = F.sum(COUNT).over(Window.partitionBy(*route))
    return months.withColumn("__total", total).where(F.col("__total") >= min_flights).drop("__total")


def identifier_mismatch_fields(flights: DataFrame) -> DataFrame:
    """Per identifier part: latest flights that disagree with it; always one row per part."""
    differs = {name: ~F.coalesce(part == value, F.lit(False)) for name, part, value in identifier_fields()}
    counts = identifier_consistency(flights).agg(*[F.count_if(d).alias(name) for name, d in differs.items()])
    rows = [F.struct(F.lit(name).alias("field"), F.col(name).alias("mismatches")) for name in differs]
    return counts.select(F.inline(F.array(*rows)))


def status_dwell_times(flights: DataFrame) -> DataFrame:
    """Per arrival status: flights that spent time in it and the mean of their total time there."""
    dated = flights.select(*SNAPSHOT_COLUMNS).where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull())
    stays = dwell_times(dated, KEY, VERSION, "arrival_status")
    return stays.groupBy("arrival_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        div_half_away(wide_sum("dwell_us"), F.count(F.lit(1)), 0).alias("mean_dwell_us"),
    )


def late_snapshot_share_by_airport(flights: DataFrame) -> DataFrame:
    """Per departure airport: the share of snapshots stamped after the flight had arrived."""
    rows = flights.select(*SNAPSHOT_COLUMNS).where(F.col(KEY).isNotNull())
    known = with_latest_values(rows, KEY, VERSION, {"local_actual_arrival": "arrival"})
    counts = known.where(F.col(VERSION).isNotNull()).groupBy("departure_airport").agg(
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.count_if(F.col(VERSION) > F.col("arrival")).cast("bigint").alias("late_snapshots"),
    )
    return counts.withColumn("late_share", F.col("late_snapshots") / F.col("snapshots"))


def delay_estimate_accuracy(flights: DataFrame) -> DataFrame:
    """Error of the delays announced before arrival against the final delay, by whole hours before arrival."""
    rows = flights.select(*SNAPSHOT_COLUMNS).where(F.col(KEY).isNotNull())
    known = with_latest_values(
        rows, KEY, VERSION, {"local_actual_arrival": "arrival", "delay_mins": "final_delay"}
    )
    ahead = micros_between(VERSION, "arrival")
    error = F.col("delay_mins").cast("bigint") - F.col("final_delay")
    estimates = known.where(ahead > 0).select(
        F.floor(ahead / F.lit(_HOUR_US)).cast("bigint").alias("hours_before"), error.alias("error")
    )
    n = F.count(F.lit(1))
    return estimates.where(F.col("error").isNotNull()).groupBy("hours_before").agg(
        n.cast("bigint").alias("estimates"),
        (wide_sum("error").cast("double") / n).alias("mean_error"),
        (wide_sum(F.abs("error")).cast("double") / n).alias("mean_abs_error"),
    )


def flight_change_log(flights: DataFrame) -> DataFrame:
    """Every value that changes between consecutive snapshots of a flight, old and new, as text."""
    rows = flights.select(*SNAPSHOT_COLUMNS).where(F.col(KEY).isNotNull())
    columns = [c for c in SNAPSHOT_COLUMNS if c not in (KEY, VERSION)]
    return value_changes(rows, KEY, VERSION, columns).withColumnRenamed(VERSION, "changed_at")


def daily_status_board(flights: DataFrame) -> DataFrame:
    """Per day with snapshots: how many flights stood in each arrival status at its end.

    Each flight is reduced to its last status of each day.  A day then changes
    the board only by the flights seen on it, and a running total over the
    days, of which there is one row each, gives the board.
    """
    rows = flights.select(*SNAPSHOT_COLUMNS).where(F.col(VERSION).isNotNull())
    newest = F.struct(order_key(VERSION, tiebreak_columns(rows, KEY, VERSION)).alias("o"), F.col("arrival_status").alias("s"))
    days = rows.groupBy(KEY, F.to_date(VERSION).alias("board_date")).agg(F.max(newest).getField("s").alias("status"))
    earlier = Window.partitionBy(KEY).orderBy("board_date")
    moves = days.select(
        "board_date",
        "status",
        F.lag("status").over(earlier).alias("left"),
        (F.row_number().over(earlier) > 1).alias("seen"),
    )

    def change(entered: Column, left: Column) -> Column:
        return F.count_if(entered) - F.count_if(F.col("seen") & left)

    boards = {"flights": F.count_if(~F.col("seen"))}
    for code in STATUS_CODES:
        boards[code.lower()] = change(F.col("status") == code, F.col("left") == code)
    boards["no_status"] = change(F.col("status").isNull(), F.col("left").isNull())
    changes = moves.groupBy("board_date").agg(*[c.alias(name) for name, c in boards.items()])
    until = Window.orderBy("board_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("board_date", *[F.sum(name).over(until).cast("bigint").alias(name) for name in boards])
