"""Flight analyses over the snapshot log, composed from the generic operators.

Every function takes DataFrames and returns a lazy DataFrame.  "Latest" means
each flight's last snapshot in history order (``latest_flights``); filters on
status, airport or date are always applied after that reduction, since moving
them earlier would change which snapshot wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.columns import FLIGHT_KEY as KEY
from snaptrail.columns import FLIGHT_VERSION as VERSION
from snaptrail.columns import SNAPSHOT_COLUMNS, STATUS_CODES
from snaptrail.functions.identifiers import compact_date
from snaptrail.functions.numeric import div_half_away, wide_sum
from snaptrail.functions.timeparts import (
    micros_between,
    scheduled_departure,
    year_month,
)
from snaptrail.operators.derive import fill_from, flag_consistency, split_key, with_season
from snaptrail.operators.dimensions import enrich
from snaptrail.operators.history import (
    change_profile,
    compact,
    first_and_last_values,
    first_matching,
    gap_summary,
    sessions,
    validity_intervals,
    value_transitions,
    version_gap_pairs,
    version_gaps,
)
from snaptrail.operators.latest import latest_per_key
from snaptrail.operators.profile import (
    log_profile,
    overactive_keys,
    rows_with_n_versions,
    versions_histogram,
)
from snaptrail.operators.quality import order_violations, varying_within_key
from snaptrail.operators.summary import group_summary, pivot_counts

COUNT = "total_vuelos"
MEAN_DELAY = "delay_medio"


def _snapshots(df: DataFrame) -> DataFrame:
    return df.select(*SNAPSHOT_COLUMNS)


def latest_state(flights: DataFrame, reduced: bool = False) -> DataFrame:
    """Each flight's latest snapshot, whole, with the fifteen snapshot columns.

    With ``reduced``, here and in the reports below, ``flights`` is a stored
    latest state, which needs no further reduction.
    """
    return _snapshots(flights) if reduced else latest_per_key(_snapshots(flights), KEY, VERSION)


def with_country(latest: DataFrame, airports: DataFrame) -> DataFrame:
    """Latest rows with the country of their departure airport."""
    return enrich(latest, airports, "departure_airport", "airport_code", [("country", "country")])


# ---------------------------------------------------------------- profiling


def flight_log_profile(flights: DataFrame) -> DataFrame:
    """Rows, distinct flights, and flights with more than one snapshot; always one row."""
    return log_profile(
        flights.select(KEY),
        KEY,
        ("total_registros", "distinct_unique_flights", "flights_more_than_one_record"),
    )


def single_snapshot_flights(flights: DataFrame) -> DataFrame:
    """Rows of flights that have exactly one snapshot."""
    return rows_with_n_versions(_snapshots(flights), KEY, 1).select(*SNAPSHOT_COLUMNS)


def two_snapshot_flights(flights: DataFrame) -> DataFrame:
    """Both rows of flights that have exactly two snapshots, even when identical."""
    return rows_with_n_versions(_snapshots(flights), KEY, 2).select(*SNAPSHOT_COLUMNS)


def snapshots_per_flight_histogram(flights: DataFrame) -> DataFrame:
    """Number of flights having each number of snapshots."""
    return versions_histogram(flights.select(KEY), KEY, "n_snapshots", "flights")


# ------------------------------------------------------------------ quality


def created_at_conflicts(flights: DataFrame) -> DataFrame:
    """Flights whose creation time takes more than one non-NULL value."""
    return varying_within_key(flights, KEY, "created_at", "created_at_distinct")


def updated_before_created(flights: DataFrame) -> DataFrame:
    """Snapshots stamped as updated strictly before the flight record was created."""
    return order_violations(_snapshots(flights), "created_at", "updated_at")


# ------------------------------------------------------------- latest state


def latest_flights(flights: DataFrame, reduced: bool = False) -> DataFrame:
    """Newest whole row of each flight, with ``rn`` always 1."""
    if reduced:
        return _snapshots(flights).withColumn("rn", F.lit(1).cast("bigint"))
    return latest_per_key(_snapshots(flights), KEY, VERSION, rank_column="rn")


# A repaired time is the first one known of these columns.
REPAIRED_DEPARTURES = {
    "effective_local_departure": ["local_departure", "created_at"],
    "effective_local_actual_departure": ["local_actual_departure", "local_departure", "created_at"],
}
REPAIRED_ARRIVALS = {
    "effective_local_arrival": ["local_arrival", "created_at"],
    "effective_local_actual_arrival": ["local_actual_arrival", "local_arrival", "created_at"],
}


def effective_departures(flights: DataFrame, reduced: bool = False) -> DataFrame:
    """Latest state with departure times repaired from the schedule and creation time."""
    return fill_from(latest_flights(flights, reduced), REPAIRED_DEPARTURES).select(
        KEY,
        "local_departure",
        "effective_local_departure",
        "local_actual_departure",
        "effective_local_actual_departure",
        "created_at",
        "rn",
    )


def effective_times(flights: DataFrame, reduced: bool = False) -> DataFrame:
    """Latest state with departure and arrival times repaired; arrival never uses departure."""
    repaired = REPAIRED_DEPARTURES | REPAIRED_ARRIVALS
    return fill_from(latest_state(flights, reduced), repaired).select(
        KEY,
        "local_departure",
        "local_actual_departure",
        "local_arrival",
        "local_actual_arrival",
        "created_at",
        "updated_at",
        *repaired,
    )


def seasonal_state(flights: DataFrame, reduced: bool = False) -> DataFrame:
    """Latest state with ``season_year``, the season of the scheduled departure."""
    return with_season(latest_state(flights, reduced), scheduled_departure())


# ------------------------------------------------------------------ reports


def flights_by_status(flights: DataFrame, reduced: bool = False) -> DataFrame:
    """Latest flights counted by arrival status, NULL a group."""
    latest = latest_state(flights, reduced)
    out = group_summary(latest, ["arrival_status"], COUNT)
    return out.orderBy(F.asc_nulls_last("arrival_status"))


def flights_by_country(flights: DataFrame, airports: DataFrame, reduced: bool = False) -> DataFrame:
    """Latest flights counted by departure country."""
    joined = with_country(latest_state(flights, reduced), airports)
    out = group_summary(joined, ["country"], COUNT, count_of=KEY)
    return out.orderBy(F.desc(COUNT), F.asc_nulls_last("country"))


def delay_by_country(flights: DataFrame, airports: DataFrame, reduced: bool = False) -> DataFrame:
    """Per departure country: latest flights and their mean arrival delay."""
    joined = with_country(latest_state(flights, reduced), airports)
    out = group_summary(
        joined, ["country"], COUNT, count_of=KEY, mean_of="delay_mins", mean_name=MEAN_DELAY
    )
    return out.orderBy(F.desc_nulls_last(MEAN_DELAY), F.asc_nulls_last("country"))


def status_by_country(flights: DataFrame, airports: DataFrame, reduced: bool = False) -> DataFrame:
    """Latest flights counted by departure country and arrival status, pairs present only."""
    joined = with_country(latest_state(flights, reduced), airports)
    out = group_summary(joined, ["country", "arrival_status"], COUNT, count_of=KEY)
    return out.orderBy(F.asc_nulls_last("country"), F.asc_nulls_last("arrival_status"))


def delay_by_country_season(flights: DataFrame, airports: DataFrame, reduced: bool = False) -> DataFrame:
    """Per departure country and season of the scheduled departure: count and mean delay."""
    joined = with_country(seasonal_state(flights, reduced), airports)
    out = group_summary(
        joined, ["country", "season_year"], COUNT, mean_of="delay_mins", mean_name=MEAN_DELAY
    )
    return out.orderBy(F.asc_nulls_last("country"), F.asc_nulls_last("season_year"))


def status_country_matrix(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Country-by-status table of latest flight counts, zeros for absent pairs."""
    joined = with_country(latest_state(flights), airports)
    values = [(code, code.lower()) for code in STATUS_CODES]
    return pivot_counts(joined, "country", "arrival_status", values, null_name="no_status")


def flights_by_airline_status(flights: DataFrame) -> DataFrame:
    """Latest flights counted by airline code and arrival status."""
    return group_summary(latest_state(flights), ["airline_code", "arrival_status"], COUNT)


def delay_by_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline code and name: latest flights and their mean arrival delay."""
    joined = enrich(latest_state(flights), airlines, "airline_code", "airline_code", [("name", "name")])
    return group_summary(
        joined, ["airline_code", "name"], COUNT, count_of=KEY, mean_of="delay_mins", mean_name=MEAN_DELAY
    )


def delay_by_route(flights: DataFrame) -> DataFrame:
    """Per route of the latest snapshot: flights and mean arrival delay."""
    return group_summary(
        latest_state(flights),
        ["departure_airport", "arrival_airport"],
        COUNT,
        count_of=KEY,
        mean_of="delay_mins",
        mean_name=MEAN_DELAY,
    )


def monthly_delay_by_country(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per departure country and scheduled month: flights and mean arrival delay."""
    latest = latest_state(flights).withColumn("flight_month", year_month(scheduled_departure()))
    joined = with_country(latest, airports)
    return group_summary(
        joined, ["country", "flight_month"], COUNT, mean_of="delay_mins", mean_name=MEAN_DELAY
    )


def on_time_share_by_airline_month(flights: DataFrame) -> DataFrame:
    """Per airline and scheduled month, the share of coded latest statuses that are on time."""
    latest = latest_state(flights)
    coded = latest.where(F.col("arrival_status").isin(STATUS_CODES)).withColumn(
        "flight_month", year_month(scheduled_departure())
    )
    out = coded.groupBy("airline_code", "flight_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("coded_flights"),
        F.count_if(F.col("arrival_status") == "OT").cast("bigint").alias("on_time"),
    )
    return out.withColumn("on_time_share", F.col("on_time") / F.col("coded_flights"))


def airport_daily_departures(flights: DataFrame) -> DataFrame:
    """Per departure airport and scheduled day: latest flights and cancellations."""
    latest = latest_state(flights).withColumn("flight_date", F.to_date(scheduled_departure()))
    return latest.groupBy("departure_airport", "flight_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        F.count_if(F.col("arrival_status") == "CX").cast("bigint").alias("cancelled"),
    )


def delay_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Mean arrival delay by hour of the scheduled departure."""
    latest = latest_state(flights).withColumn("departure_hour", F.hour(scheduled_departure()))
    return group_summary(latest, ["departure_hour"], COUNT, mean_of="delay_mins", mean_name=MEAN_DELAY)


def route_rows(flights: DataFrame) -> DataFrame:
    """Latest rows that name a flight and both airports of its route."""
    return latest_state(flights).where(
        F.col(KEY).isNotNull()
        & F.col("departure_airport").isNotNull()
        & F.col("arrival_airport").isNotNull()
    )


def busiest_routes(flights: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` routes with the most latest flights, ranked."""
    routes = route_rows(flights).groupBy("departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights")
    )
    ranked = routes.orderBy(F.desc("flights"), "departure_airport", "arrival_airport").limit(top)
    return _numbered(ranked, [F.desc("flights"), F.asc("departure_airport"), F.asc("arrival_airport")]).select(
        "rank_no", "departure_airport", "arrival_airport", "flights"
    )


def top_delayed_routes(flights: DataFrame, top: int = 20, min_flights: int = 30) -> DataFrame:
    """The ``top`` routes with the worst exact mean delay among routes with enough flights."""
    rows = route_rows(flights).where(F.col("delay_mins").isNotNull())
    routes = (
        rows.groupBy("departure_airport", "arrival_airport")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            (wide_sum("delay_mins").cast("double") / F.count(F.lit(1))).alias("__mean"),
        )
        .where(F.col("flights") >= min_flights)
    )
    order = [F.desc("__mean"), F.asc("departure_airport"), F.asc("arrival_airport")]
    ranked = routes.orderBy(*order).limit(top)
    return _numbered(ranked, order).select(
        "rank_no",
        "departure_airport",
        "arrival_airport",
        "flights",
        F.col("__mean").alias("mean_delay"),
    )


def _numbered(df: DataFrame, order) -> DataFrame:
    """Rank a result that is already cut to a handful of rows."""
    from pyspark.sql import Window

    return df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- identifiers

ID_TOKENS = [
    "id_airline_code",
    "id_flight_number",
    "id_date_flight",
    "id_departure_airport",
    "id_arrival_airport",
]


def identifier_fields() -> list[tuple[str, Column, Column]]:
    """Checked parts of the identifier: a name, the part, and the value that it must equal."""
    return [
        ("airline", F.col("id_airline_code"), F.col("airline_code")),
        ("date", F.col("id_date_flight"), compact_date(scheduled_departure())),
        ("departure", F.col("id_departure_airport"), F.col("departure_airport")),
        ("arrival", F.col("id_arrival_airport"), F.col("arrival_airport")),
    ]


def with_identifier_check(rows: DataFrame) -> DataFrame:
    """Rows with the five identifier tokens and the 0/1 agreement flag ``is_consistent``."""
    pairs = [(part, value) for _, part, value in identifier_fields()]
    return flag_consistency(split_key(rows, KEY, ID_TOKENS), pairs, "is_consistent")


def identifier_consistency(flights: DataFrame, reduced: bool = False) -> DataFrame:
    """Latest rows with the five identifier tokens and a 0/1 agreement flag."""
    return with_identifier_check(latest_state(flights, reduced)).select(
        KEY,
        "airline_code",
        "departure_airport",
        "arrival_airport",
        "local_departure",
        "created_at",
        "updated_at",
        *ID_TOKENS,
        "is_consistent",
    )


def inconsistent_flights(flights: DataFrame, reduced: bool = False, checked: DataFrame | None = None) -> DataFrame:
    """Latest rows that disagree with their identifier.

    ``checked``, here and below, is the ``identifier_consistency`` of ``flights`` where it is stored already.
    """
    rows = identifier_consistency(flights, reduced) if checked is None else checked
    return rows.where(F.col("is_consistent") == 0)


def inconsistent_flight_count(flights: DataFrame, reduced: bool = False, checked: DataFrame | None = None) -> DataFrame:
    """Number of latest rows that disagree with their identifier; always one row."""
    return inconsistent_flights(flights, reduced, checked).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_vuelos_no_consistentes")
    )


def inconsistent_by_airline(
    flights: DataFrame, airlines: DataFrame, reduced: bool = False, checked: DataFrame | None = None
) -> DataFrame:
    """Inconsistent latest rows counted by the airline name of their ``airline_code``."""
    rows = inconsistent_flights(flights, reduced, checked)
    joined = enrich(rows, airlines, "airline_code", "airline_code", [("name", "name")])
    out = group_summary(joined, ["name"], "total_vuelos_no_consistentes")
    return out.orderBy(F.desc("total_vuelos_no_consistentes"), F.asc_nulls_last("name"))


# ------------------------------------------------------------------ history

_TWO_HOURS_US = 2 * 3600 * 1_000_000


def update_cadence_by_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per departure airport: mean gap between consecutive snapshots over the whole log.

    A gap belongs to the later snapshot's airport.  The pooled mean is taken
    per airport code first and the airport labels are joined to that small
    result, which gives the same rows as joining first.
    """
    pairs = version_gap_pairs(_snapshots(flights), KEY, VERSION, keep=[KEY, "departure_airport"])
    per_airport = gap_summary(
        pairs, ["departure_airport"], KEY, VERSION, COUNT, "frecuencia_media_actualizacion_us"
    )
    labels = enrich(
        per_airport,
        airports,
        "departure_airport",
        "airport_code",
        [("airport_name", "airport_name"), ("country", "country")],
    )
    return labels.select(
        "departure_airport", "airport_name", "country", COUNT, "frecuencia_media_actualizacion_us"
    ).orderBy(F.asc_nulls_last("departure_airport"))


def snapshot_version_gaps(flights: DataFrame) -> DataFrame:
    """Each snapshot with the previous snapshot time of its flight and the gap in microseconds."""
    gaps = version_gaps(_snapshots(flights), KEY, VERSION, keep=[KEY, "departure_airport"])
    return gaps.select(
        KEY,
        "departure_airport",
        VERSION,
        F.col("previous_updated_at").alias("previous_updated_at"),
        "gap_us",
    )


def column_change_profile(flights: DataFrame) -> DataFrame:
    """For each snapshot column, consecutive pairs of a flight and pairs where its value changes."""
    rows = _snapshots(flights).where(F.col(KEY).isNotNull())
    columns = [c for c in SNAPSHOT_COLUMNS if c not in (KEY, VERSION)]
    return change_profile(rows, KEY, VERSION, columns)


def status_transitions(flights: DataFrame) -> DataFrame:
    """Counts of arrival status moves between consecutive snapshots of a flight."""
    rows = _snapshots(flights).where(F.col(KEY).isNotNull())
    moves = value_transitions(rows, KEY, VERSION, "arrival_status")
    return moves.select(
        F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status"), "transitions"
    )


def compact_history(flights: DataFrame) -> DataFrame:
    """The log without repeats and without snapshots identical to the previous one."""
    return compact(_snapshots(flights), KEY, VERSION)


def snapshot_validity_intervals(flights: DataFrame) -> DataFrame:
    """Distinct snapshots, each valid from its update until the flight's next one."""
    return validity_intervals(_snapshots(flights), KEY, VERSION)


def snapshot_sessions(flights: DataFrame) -> DataFrame:
    """Bursts of a flight's updates separated by more than two hours of silence."""
    return sessions(flights.select(KEY, VERSION), KEY, VERSION, _TWO_HOURS_US).select(
        KEY, "session_start", "session_end", "snapshots"
    )


def diverted_flights(flights: DataFrame) -> DataFrame:
    """Flights whose arrival airport takes more than one value, with the first and last one."""
    rows = _snapshots(flights).where(F.col(KEY).isNotNull())
    vals = first_and_last_values(rows, KEY, VERSION, "arrival_airport")
    return vals.where(F.col("values") > 1).select(
        KEY,
        F.col("values").alias("arrival_airports"),
        F.col("first_value").alias("first_arrival_airport"),
        F.col("last_value").alias("last_arrival_airport"),
    )


def arrival_report_latency(flights: DataFrame) -> DataFrame:
    """Per airline: how long after the actual arrival the feed first reports it."""
    rows = _snapshots(flights).where(F.col(KEY).isNotNull())
    reported = F.col("local_actual_arrival").isNotNull() & F.col(VERSION).isNotNull()
    first = first_matching(rows, KEY, VERSION, reported)
    latency = micros_between("local_actual_arrival", VERSION)
    return first.groupBy("airline_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        div_half_away(wide_sum(latency), F.count(latency), 0).alias("mean_latency_us"),
    )


def overactive_flights(flights: DataFrame, min_rows: int = 50) -> DataFrame:
    """Identifiers with more than ``min_rows`` snapshots, such as a looping feed."""
    return overactive_keys(flights.select(KEY, VERSION), KEY, VERSION, min_rows)
