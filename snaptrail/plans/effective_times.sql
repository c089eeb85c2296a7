-- Latest rows with repaired departure and arrival times.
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
SELECT unique_identifier, local_departure, local_actual_departure, local_arrival, local_actual_arrival,
       created_at, updated_at,
       coalesce(local_departure, created_at) AS effective_local_departure,
       coalesce(local_actual_departure, local_departure, created_at) AS effective_local_actual_departure,
       coalesce(local_arrival, created_at) AS effective_local_arrival,
       coalesce(local_actual_arrival, local_arrival, created_at) AS effective_local_actual_arrival
FROM latest
