-- Share of snapshots stamped after the flight's actual arrival, by departure airport.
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
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT f.departure_airport, CAST(count(*) AS BIGINT) AS snapshots,
       CAST(count(*) FILTER (WHERE f.updated_at > l.local_actual_arrival) AS BIGINT) AS late_snapshots,
       count(*) FILTER (WHERE f.updated_at > l.local_actual_arrival) / count(*) AS late_share
FROM flight_snapshots f JOIN latest l ON f.unique_identifier = l.unique_identifier
WHERE f.updated_at IS NOT NULL
GROUP BY f.departure_airport
