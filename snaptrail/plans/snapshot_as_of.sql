-- State of every flight as known at 2024-06-30 23:59:59.
WITH known AS (
    SELECT * FROM flight_snapshots
    WHERE updated_at IS NOT NULL AND updated_at <= TIMESTAMP '2024-06-30 23:59:59'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY unique_identifier ORDER BY updated_at DESC NULLS FIRST, airline_code DESC NULLS FIRST,
                 departure_airport DESC NULLS FIRST, arrival_airport DESC NULLS FIRST,
                 local_departure DESC NULLS FIRST, local_actual_departure DESC NULLS FIRST,
                 local_arrival DESC NULLS FIRST, local_actual_arrival DESC NULLS FIRST,
                 delay_mins DESC NULLS FIRST, arrival_status DESC NULLS FIRST,
                 created_at DESC NULLS FIRST, status DESC NULLS FIRST,
                 departure_delay DESC NULLS FIRST, arrival_delay DESC NULLS FIRST) AS rn FROM known
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
