-- Data-quality checks with their number of failing rows or flights.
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
conflicts AS (
    SELECT unique_identifier FROM flight_snapshots GROUP BY unique_identifier HAVING count(DISTINCT created_at) > 1
),
versions AS (
    SELECT unique_identifier, updated_at, count(*) AS n
    FROM (SELECT DISTINCT * FROM flight_snapshots WHERE unique_identifier IS NOT NULL AND updated_at IS NOT NULL)
    GROUP BY unique_identifier, updated_at
),
tops AS (
    SELECT unique_identifier, arg_max(n, updated_at) AS n FROM versions GROUP BY unique_identifier
),
consistency AS (
    SELECT CASE WHEN split_part(unique_identifier, '-', 1) = airline_code
                 AND split_part(unique_identifier, '-', 3) = strftime(coalesce(local_departure, created_at), '%Y%m%d')
                 AND split_part(unique_identifier, '-', 4) = departure_airport
                 AND split_part(unique_identifier, '-', 5) = arrival_airport
           THEN 1 ELSE 0 END AS ok
    FROM latest
)
SELECT 'created_at_conflicts' AS check_name, CAST((SELECT count(*) FROM conflicts) AS BIGINT) AS violations
UNION ALL SELECT 'updated_before_created', CAST((SELECT count(*) FROM flight_snapshots WHERE updated_at < created_at) AS BIGINT)
UNION ALL SELECT 'null_identifier', CAST((SELECT count(*) FROM flight_snapshots WHERE unique_identifier IS NULL) AS BIGINT)
UNION ALL SELECT 'null_updated_at', CAST((SELECT count(*) FROM flight_snapshots WHERE updated_at IS NULL) AS BIGINT)
UNION ALL SELECT 'repeated_rows', CAST((SELECT count(*) FROM flight_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_snapshots)) AS BIGINT)
UNION ALL SELECT 'tied_versions', CAST((SELECT count(*) FROM tops WHERE n > 1) AS BIGINT)
UNION ALL SELECT 'unknown_airline', CAST((SELECT count(*) FROM latest WHERE airline_code IS NOT NULL
    AND airline_code NOT IN (SELECT airline_code FROM airlines WHERE airline_code IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'unknown_departure_airport', CAST((SELECT count(*) FROM latest WHERE departure_airport IS NOT NULL
    AND departure_airport NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'inconsistent_identifier', CAST((SELECT count(*) FROM consistency WHERE ok = 0) AS BIGINT)
