-- Flights and mean delay by route and scheduled month, for routes with at least 30 flights.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY unique_identifier
        ORDER BY updated_at DESC NULLS FIRST, airline_code DESC NULLS FIRST,
                 departure_airport DESC NULLS FIRST, arrival_airport DESC NULLS FIRST,
                 local_departure DESC NULLS FIRST, local_actual_departure DESC NULLS FIRST,
                 local_arrival DESC NULLS FIRST, local_actual_arrival DESC NULLS FIRST,
                 delay_mins DESC NULLS FIRST, arrival_status DESC NULLS FIRST,
                 created_at DESC NULLS FIRST, status DESC NULLS FIRST,
                 departure_delay DESC NULLS FIRST, arrival_delay DESC NULLS FIRST) AS rn
    FROM flight_snapshots
),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
routes AS (
    SELECT *, strftime(coalesce(local_departure, created_at), '%Y-%m') AS flight_month,
           count(*) OVER (PARTITION BY departure_airport, arrival_airport) AS route_flights
    FROM latest
    WHERE unique_identifier IS NOT NULL AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
)
SELECT departure_airport, arrival_airport, flight_month, CAST(count(*) AS BIGINT) AS total_vuelos,
       CASE WHEN count(delay_mins) > 0 THEN CAST(sign(sum(delay_mins)::HUGEINT) * ((200 * abs(sum(delay_mins)::HUGEINT) + count(delay_mins)) // (2 * count(delay_mins))) AS DOUBLE) / 100 END AS delay_medio
FROM routes WHERE route_flights >= 30
GROUP BY departure_airport, arrival_airport, flight_month
