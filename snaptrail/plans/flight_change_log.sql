-- Every value that differs from the flight's previous snapshot.
WITH ordered AS (
    SELECT *, lag(f) OVER w AS old
    FROM flight_snapshots f
    WHERE unique_identifier IS NOT NULL
    WINDOW w AS (PARTITION BY unique_identifier ORDER BY updated_at ASC NULLS LAST, airline_code ASC NULLS LAST,
                 departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                 local_departure ASC NULLS LAST, local_actual_departure ASC NULLS LAST,
                 local_arrival ASC NULLS LAST, local_actual_arrival ASC NULLS LAST,
                 delay_mins ASC NULLS LAST, arrival_status ASC NULLS LAST,
                 created_at ASC NULLS LAST, status ASC NULLS LAST,
                 departure_delay ASC NULLS LAST, arrival_delay ASC NULLS LAST)
),
pairs AS (SELECT * FROM ordered WHERE old IS NOT NULL)
SELECT unique_identifier, updated_at AS changed_at, 'airline_code' AS column_name,
       CAST(old.airline_code AS VARCHAR) AS old_value, CAST(airline_code AS VARCHAR) AS new_value
FROM pairs WHERE old.airline_code IS DISTINCT FROM airline_code
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'departure_airport' AS column_name,
       CAST(old.departure_airport AS VARCHAR) AS old_value, CAST(departure_airport AS VARCHAR) AS new_value
FROM pairs WHERE old.departure_airport IS DISTINCT FROM departure_airport
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'arrival_airport' AS column_name,
       CAST(old.arrival_airport AS VARCHAR) AS old_value, CAST(arrival_airport AS VARCHAR) AS new_value
FROM pairs WHERE old.arrival_airport IS DISTINCT FROM arrival_airport
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'local_departure' AS column_name,
       rtrim(rtrim(strftime(old.local_departure, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS old_value, rtrim(rtrim(strftime(local_departure, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS new_value
FROM pairs WHERE old.local_departure IS DISTINCT FROM local_departure
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'local_actual_departure' AS column_name,
       rtrim(rtrim(strftime(old.local_actual_departure, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS old_value, rtrim(rtrim(strftime(local_actual_departure, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS new_value
FROM pairs WHERE old.local_actual_departure IS DISTINCT FROM local_actual_departure
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'local_arrival' AS column_name,
       rtrim(rtrim(strftime(old.local_arrival, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS old_value, rtrim(rtrim(strftime(local_arrival, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS new_value
FROM pairs WHERE old.local_arrival IS DISTINCT FROM local_arrival
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'local_actual_arrival' AS column_name,
       rtrim(rtrim(strftime(old.local_actual_arrival, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS old_value, rtrim(rtrim(strftime(local_actual_arrival, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS new_value
FROM pairs WHERE old.local_actual_arrival IS DISTINCT FROM local_actual_arrival
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'delay_mins' AS column_name,
       CAST(old.delay_mins AS VARCHAR) AS old_value, CAST(delay_mins AS VARCHAR) AS new_value
FROM pairs WHERE old.delay_mins IS DISTINCT FROM delay_mins
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'arrival_status' AS column_name,
       CAST(old.arrival_status AS VARCHAR) AS old_value, CAST(arrival_status AS VARCHAR) AS new_value
FROM pairs WHERE old.arrival_status IS DISTINCT FROM arrival_status
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'created_at' AS column_name,
       rtrim(rtrim(strftime(old.created_at, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS old_value, rtrim(rtrim(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS new_value
FROM pairs WHERE old.created_at IS DISTINCT FROM created_at
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'status' AS column_name,
       CAST(old.status AS VARCHAR) AS old_value, CAST(status AS VARCHAR) AS new_value
FROM pairs WHERE old.status IS DISTINCT FROM status
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'departure_delay' AS column_name,
       CAST(old.departure_delay AS VARCHAR) AS old_value, CAST(departure_delay AS VARCHAR) AS new_value
FROM pairs WHERE old.departure_delay IS DISTINCT FROM departure_delay
UNION ALL
SELECT unique_identifier, updated_at AS changed_at, 'arrival_delay' AS column_name,
       CAST(old.arrival_delay AS VARCHAR) AS old_value, CAST(arrival_delay AS VARCHAR) AS new_value
FROM pairs WHERE old.arrival_delay IS DISTINCT FROM arrival_delay
