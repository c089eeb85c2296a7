-- Snapshots that change something: each flight's first row and rows differing from the previous one.
WITH marked AS (
    SELECT *, row_number() OVER w AS pos, (unique_identifier IS DISTINCT FROM lag(unique_identifier) OVER w OR airline_code IS DISTINCT FROM lag(airline_code) OVER w OR departure_airport IS DISTINCT FROM lag(departure_airport) OVER w OR arrival_airport IS DISTINCT FROM lag(arrival_airport) OVER w OR local_departure IS DISTINCT FROM lag(local_departure) OVER w OR local_actual_departure IS DISTINCT FROM lag(local_actual_departure) OVER w OR local_arrival IS DISTINCT FROM lag(local_arrival) OVER w OR local_actual_arrival IS DISTINCT FROM lag(local_actual_arrival) OVER w OR delay_mins IS DISTINCT FROM lag(delay_mins) OVER w OR arrival_status IS DISTINCT FROM lag(arrival_status) OVER w OR created_at IS DISTINCT FROM lag(created_at) OVER w OR status IS DISTINCT FROM lag(status) OVER w OR departure_delay IS DISTINCT FROM lag(departure_delay) OVER w OR arrival_delay IS DISTINCT FROM lag(arrival_delay) OVER w) AS differs
    FROM flight_snapshots
    WINDOW w AS (PARTITION BY unique_identifier ORDER BY updated_at ASC NULLS LAST, airline_code ASC NULLS LAST,
                 departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                 local_departure ASC NULLS LAST, local_actual_departure ASC NULLS LAST,
                 local_arrival ASC NULLS LAST, local_actual_arrival ASC NULLS LAST,
                 delay_mins ASC NULLS LAST, arrival_status ASC NULLS LAST,
                 created_at ASC NULLS LAST, status ASC NULLS LAST,
                 departure_delay ASC NULLS LAST, arrival_delay ASC NULLS LAST)
)
SELECT unique_identifier, airline_code, departure_airport, arrival_airport, local_departure, local_actual_departure, local_arrival, local_actual_arrival, delay_mins, arrival_status, created_at, updated_at, status, departure_delay, arrival_delay FROM marked WHERE pos = 1 OR differs
