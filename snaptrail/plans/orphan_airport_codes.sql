-- Departure and arrival codes of latest rows unknown to the airport dimension.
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
used AS (
    SELECT departure_airport AS airport_code, 'departure' AS role FROM latest
    UNION ALL
    SELECT arrival_airport, 'arrival' FROM latest
)
SELECT airport_code, role, CAST(count(*) AS BIGINT) AS flights
FROM used
WHERE airport_code IS NOT NULL AND airport_code NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)
GROUP BY airport_code, role
