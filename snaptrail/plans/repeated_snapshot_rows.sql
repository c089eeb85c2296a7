-- Snapshot rows occurring two or more times, with their number of copies.
SELECT unique_identifier, airline_code, departure_airport, arrival_airport, local_departure, local_actual_departure, local_arrival, local_actual_arrival, delay_mins, arrival_status, created_at, updated_at, status, departure_delay, arrival_delay, CAST(count(*) AS BIGINT) AS copies
FROM flight_snapshots GROUP BY ALL HAVING count(*) > 1
