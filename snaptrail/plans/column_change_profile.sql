-- Per snapshot column: consecutive pairs of a flight and pairs whose value changes.
WITH ordered AS (
    SELECT *,
           lag(airline_code) OVER w AS prev_airline_code,
           lag(departure_airport) OVER w AS prev_departure_airport,
           lag(arrival_airport) OVER w AS prev_arrival_airport,
           lag(local_departure) OVER w AS prev_local_departure,
           lag(local_actual_departure) OVER w AS prev_local_actual_departure,
           lag(local_arrival) OVER w AS prev_local_arrival,
           lag(local_actual_arrival) OVER w AS prev_local_actual_arrival,
           lag(delay_mins) OVER w AS prev_delay_mins,
           lag(arrival_status) OVER w AS prev_arrival_status,
           lag(created_at) OVER w AS prev_created_at,
           lag(status) OVER w AS prev_status,
           lag(departure_delay) OVER w AS prev_departure_delay,
           lag(arrival_delay) OVER w AS prev_arrival_delay,
           row_number() OVER w AS pos
    FROM flight_snapshots
    WHERE unique_identifier IS NOT NULL
    WINDOW w AS (PARTITION BY unique_identifier ORDER BY updated_at ASC NULLS LAST, airline_code ASC NULLS LAST,
                 departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                 local_departure ASC NULLS LAST, local_actual_departure ASC NULLS LAST,
                 local_arrival ASC NULLS LAST, local_actual_arrival ASC NULLS LAST,
                 delay_mins ASC NULLS LAST, arrival_status ASC NULLS LAST,
                 created_at ASC NULLS LAST, status ASC NULLS LAST,
                 departure_delay ASC NULLS LAST, arrival_delay ASC NULLS LAST)
),
pairs AS (SELECT * FROM ordered WHERE pos > 1)
SELECT 'airline_code' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE airline_code IS DISTINCT FROM prev_airline_code) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'departure_airport' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE departure_airport IS DISTINCT FROM prev_departure_airport) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'arrival_airport' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE arrival_airport IS DISTINCT FROM prev_arrival_airport) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'local_departure' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE local_departure IS DISTINCT FROM prev_local_departure) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'local_actual_departure' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE local_actual_departure IS DISTINCT FROM prev_local_actual_departure) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'local_arrival' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE local_arrival IS DISTINCT FROM prev_local_arrival) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'local_actual_arrival' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE local_actual_arrival IS DISTINCT FROM prev_local_actual_arrival) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'delay_mins' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE delay_mins IS DISTINCT FROM prev_delay_mins) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'arrival_status' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE arrival_status IS DISTINCT FROM prev_arrival_status) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE created_at IS DISTINCT FROM prev_created_at) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'status' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM prev_status) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'departure_delay' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE departure_delay IS DISTINCT FROM prev_departure_delay) AS BIGINT) AS changes FROM pairs
UNION ALL
SELECT 'arrival_delay' AS column_name, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE arrival_delay IS DISTINCT FROM prev_arrival_delay) AS BIGINT) AS changes FROM pairs
