-- Distinct snapshots with validity intervals.
WITH d AS (SELECT DISTINCT * FROM flight_snapshots),
marked AS (
    SELECT *, lead(updated_at) OVER w AS next_updated_at, lead(1) OVER w AS has_next
    FROM d
    WINDOW w AS (PARTITION BY unique_identifier ORDER BY updated_at ASC NULLS LAST, airline_code ASC NULLS LAST,
                 departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                 local_departure ASC NULLS LAST, local_actual_departure ASC NULLS LAST,
                 local_arrival ASC NULLS LAST, local_actual_arrival ASC NULLS LAST,
                 delay_mins ASC NULLS LAST, arrival_status ASC NULLS LAST,
                 created_at ASC NULLS LAST, status ASC NULLS LAST,
                 departure_delay ASC NULLS LAST, arrival_delay ASC NULLS LAST)
)
SELECT unique_identifier, airline_code, departure_airport, arrival_airport, local_departure, local_actual_departure, local_arrival, local_actual_arrival, delay_mins, arrival_status, created_at, updated_at, status, departure_delay, arrival_delay, updated_at AS valid_from, next_updated_at AS valid_to, has_next IS NULL AS is_current
FROM marked
