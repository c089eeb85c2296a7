"""Data-quality audit of the snapshot log and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.columns import FLIGHT_KEY as KEY
from snaptrail.columns import FLIGHT_VERSION as VERSION
from snaptrail.columns import SNAPSHOT_COLUMNS
from snaptrail.operators.dimensions import enrich
from snaptrail.operators.latest import latest_as_of
from snaptrail.operators.quality import (
    duplicate_keys,
    orphan_codes,
    repeated_rows,
    tied_latest_versions,
    varying_within_key,
)
from snaptrail.plans.flights import identifier_consistency, latest_state

AUDIT_CHECKS = [
    "created_at_conflicts",
    "updated_before_created",
    "null_identifier",
    "null_updated_at",
    "repeated_rows",
    "tied_versions",
    "unknown_airline",
    "unknown_departure_airport",
    "inconsistent_identifier",
]


def repeated_snapshot_rows(flights: DataFrame) -> DataFrame:
    """Snapshot rows delivered more than once, with their number of copies."""
    return repeated_rows(flights.select(*SNAPSHOT_COLUMNS), "copies")


def duplicate_dimension_keys(airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Dimension keys listed on two or more rows, per table."""
    return duplicate_keys(airports, "airport_code", "airports").unionByName(
        duplicate_keys(airlines, "airline_code", "airlines")
    )


def orphan_airline_codes(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airline codes of latest rows that the airline dimension does not know."""
    return orphan_codes(latest_state(flights), "airline_code", airlines, "airline_code", "flights")


def orphan_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departure and arrival codes of latest rows missing from the airport dimension."""
    latest = latest_state(flights)
    roles = latest.select(
        F.explode(
            F.array(
                F.struct(F.col("departure_airport").alias("airport_code"), F.lit("departure").alias("role")),
                F.struct(F.col("arrival_airport").alias("airport_code"), F.lit("arrival").alias("role")),
            )
        ).alias("__r")
    ).select("__r.*")
    keys = airports.select("airport_code").where(F.col("airport_code").isNotNull()).distinct()
    used = roles.where(F.col("airport_code").isNotNull()).groupBy("airport_code", "role").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights")
    )
    return used.join(keys, on="airport_code", how="left_anti")


def _known(latest: DataFrame, dim: DataFrame, column: str, dim_key: str, flag: str) -> DataFrame:
    keys = dim.select(F.col(dim_key).alias("__code")).where(F.col("__code").isNotNull()).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    return enrich(latest, keys, column, "__code", [(flag, flag)])


def quality_audit_report(
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    state: DataFrame | None = None,
    marks: DataFrame | None = None,
) -> DataFrame:
    """One row per check with its number of failing rows or flights; all nine always present.

    ``state`` is the latest state of ``flights``, and ``marks`` the hashes of
    its repeated rows, where they are stored already.
    """
    rows = flights.select(*SNAPSHOT_COLUMNS)
    row_checks = rows.agg(
        F.count_if(F.col(VERSION) < F.col("created_at")).alias("updated_before_created"),
        F.count_if(F.col(KEY).isNull()).alias("null_identifier"),
        F.count_if(F.col(VERSION).isNull()).alias("null_updated_at"),
    )
    conflicts = varying_within_key(rows, KEY, "created_at", "n").agg(F.count(F.lit(1)).alias("created_at_conflicts"))
    ties = tied_latest_versions(rows, KEY, VERSION).agg(F.count(F.lit(1)).alias("tied_versions"))

    current = latest_state(rows) if state is None else state.select(*SNAPSHOT_COLUMNS)
    latest = identifier_consistency(current, reduced=True)
    latest = _known(latest, airlines, "airline_code", "airline_code", "__airline_known")
    latest = _known(latest, airports, "departure_airport", "airport_code", "__airport_known")
    latest_checks = latest.agg(
        F.count_if(F.col("airline_code").isNotNull() & F.col("__airline_known").isNull()).alias("unknown_airline"),
        F.count_if(F.col("departure_airport").isNotNull() & F.col("__airport_known").isNull()).alias(
            "unknown_departure_airport"
        ),
        F.count_if(F.col("is_consistent") == 0).alias("inconsistent_identifier"),
    )

    def checks(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names])
            ).alias("__c")
        ).select("__c.*")

    parts = [
        checks(conflicts, ["created_at_conflicts"]),
        checks(row_checks, ["updated_before_created", "null_identifier", "null_updated_at"]),
        checks(
            repeated_rows(rows, "__n", marks).agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("repeated_rows")),
            ["repeated_rows"],
        ),
        checks(ties, ["tied_versions"]),
        checks(latest_checks, ["unknown_airline", "unknown_departure_airport", "inconsistent_identifier"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_as_of(flights: DataFrame, moment: str = "2024-06-30 23:59:59") -> DataFrame:
    """State of every flight as known at ``moment`` (local clock)."""
    at = F.lit(moment).cast("timestamp_ntz")
    return latest_as_of(flights.select(*SNAPSHOT_COLUMNS), KEY, VERSION, at)


def enriched_latest_flights(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Latest rows with airline name and departure airport name and country attached."""
    latest = latest_state(flights)
    with_airline = enrich(latest, airlines, "airline_code", "airline_code", [("name", "airline_name")])
    return enrich(
        with_airline,
        airports,
        "departure_airport",
        "airport_code",
        [("airport_name", "departure_airport_name"), ("country", "departure_country")],
    )


# ------------------------------------------------------------------ approx


def approx_distinct_flights_by_day(flights: DataFrame) -> DataFrame:
    """Approximate distinct flights updated on each calendar day."""
    from snaptrail.operators.approx import approx_distinct_by

    rows = flights.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull()).select(
        F.to_date(VERSION).alias("update_date"), KEY
    )
    return approx_distinct_by(rows, ["update_date"], KEY, "approx_flights")


def approx_delay_quantiles_by_country(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per departure country, from latest rows."""
    from snaptrail.operators.approx import approx_quantiles_by

    joined = enrich(latest_state(flights), airports, "departure_airport", "airport_code", [("country", "country")])
    return approx_quantiles_by(
        joined, ["country"], "delay_mins", [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")], "flights_with_delay"
    )


def approx_gap_quantiles_by_airport(flights: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of the gap between consecutive snapshots, per airport."""
    from snaptrail.operators.approx import approx_quantiles_by
    from snaptrail.plans.flights import snapshot_version_gaps

    gaps = snapshot_version_gaps(flights)
    return approx_quantiles_by(
        gaps, ["departure_airport"], "gap_us", [(0.5, "p50_gap_us"), (0.95, "p95_gap_us")], "gaps"
    )


def frequent_routes_approx(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all snapshot rows, with their row counts."""
    from snaptrail.operators.approx import heavy_hitters

    return heavy_hitters(flights.select("departure_airport", "arrival_airport"), ["departure_airport", "arrival_airport"], share, "approx_rows")


def stratified_flight_sample(flights: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the flights of each latest airline, with every row of each chosen flight."""
    from snaptrail.operators.sampling import choose_keys, rows_of_keys

    rows = flights.select(*SNAPSHOT_COLUMNS).where(F.col(KEY).isNotNull())
    strata = latest_state(rows).select(KEY, "airline_code")
    chosen = choose_keys(strata, KEY, "airline_code", fraction, seed)
    return rows_of_keys(rows, chosen, KEY)
