-- Row count of each of the seventeen flight analyses.
SELECT 'flight_log_profile' AS report_name, CAST((SELECT count(*) FROM (
WITH per_key AS (
    SELECT unique_identifier, count(*) AS n FROM flight_snapshots GROUP BY unique_identifier
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_registros,
       CAST(count(unique_identifier) AS BIGINT) AS distinct_unique_flights,
       CAST(count(*) FILTER (WHERE unique_identifier IS NOT NULL AND n > 1) AS BIGINT)
           AS flights_more_than_one_record
FROM per_key
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'single_snapshot_flights' AS report_name, CAST((SELECT count(*) FROM (
SELECT f.*
FROM flight_snapshots f
JOIN (SELECT unique_identifier FROM flight_snapshots
      WHERE unique_identifier IS NOT NULL
      GROUP BY unique_identifier HAVING count(*) = 1) k
  ON f.unique_identifier = k.unique_identifier
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'two_snapshot_flights' AS report_name, CAST((SELECT count(*) FROM (
SELECT f.*
FROM flight_snapshots f
JOIN (SELECT unique_identifier FROM flight_snapshots
      WHERE unique_identifier IS NOT NULL
      GROUP BY unique_identifier HAVING count(*) = 2) k
  ON f.unique_identifier = k.unique_identifier
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'created_at_conflicts' AS report_name, CAST((SELECT count(*) FROM (
SELECT unique_identifier, CAST(count(DISTINCT created_at) AS BIGINT) AS created_at_distinct
FROM flight_snapshots
GROUP BY unique_identifier
HAVING count(DISTINCT created_at) > 1
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'updated_before_created' AS report_name, CAST((SELECT count(*) FROM (
SELECT * FROM flight_snapshots WHERE updated_at < created_at
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'latest_flights' AS report_name, CAST((SELECT count(*) FROM (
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
SELECT *, CAST(1 AS BIGINT) AS rn FROM latest
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'effective_departures' AS report_name, CAST((SELECT count(*) FROM (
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
SELECT unique_identifier, local_departure,
       coalesce(local_departure, created_at) AS effective_local_departure,
       local_actual_departure,
       coalesce(local_actual_departure, local_departure, created_at) AS effective_local_actual_departure,
       created_at, CAST(1 AS BIGINT) AS rn
FROM latest
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'effective_times' AS report_name, CAST((SELECT count(*) FROM (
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
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'flights_by_status' AS report_name, CAST((SELECT count(*) FROM (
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
SELECT arrival_status, CAST(count(*) AS BIGINT) AS total_vuelos
FROM latest GROUP BY arrival_status ORDER BY arrival_status NULLS LAST
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'flights_by_country' AS report_name, CAST((SELECT count(*) FROM (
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
SELECT a.country, CAST(count(l.unique_identifier) AS BIGINT) AS total_vuelos
FROM latest l LEFT JOIN airports a ON l.departure_airport = a.airport_code
GROUP BY a.country ORDER BY total_vuelos DESC, a.country NULLS LAST
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'delay_by_country' AS report_name, CAST((SELECT count(*) FROM (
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
SELECT a.country, CAST(count(l.unique_identifier) AS BIGINT) AS total_vuelos,
       CASE WHEN count(delay_mins) > 0 THEN CAST(sign(sum(delay_mins)::HUGEINT) * ((200 * abs(sum(delay_mins)::HUGEINT) + count(delay_mins)) // (2 * count(delay_mins))) AS DOUBLE) / 100 END AS delay_medio
FROM latest l LEFT JOIN airports a ON l.departure_airport = a.airport_code
GROUP BY a.country ORDER BY delay_medio DESC NULLS LAST, a.country NULLS LAST
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'status_by_country' AS report_name, CAST((SELECT count(*) FROM (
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
SELECT a.country, l.arrival_status, CAST(count(l.unique_identifier) AS BIGINT) AS total_vuelos
FROM latest l LEFT JOIN airports a ON l.departure_airport = a.airport_code
GROUP BY a.country, l.arrival_status
ORDER BY a.country NULLS LAST, l.arrival_status NULLS LAST
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'delay_by_country_season' AS report_name, CAST((SELECT count(*) FROM (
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
seasoned AS (
    SELECT *, CASE
        WHEN month(coalesce(local_departure, created_at)) IN (12, 1, 2) THEN 'Invierno'
        WHEN month(coalesce(local_departure, created_at)) IN (3, 4, 5) THEN 'Primavera'
        WHEN month(coalesce(local_departure, created_at)) IN (6, 7, 8) THEN 'Verano'
        WHEN month(coalesce(local_departure, created_at)) IN (9, 10, 11) THEN 'Otoño'
    END AS season_year
    FROM latest
)
SELECT a.country, s.season_year, CAST(count(*) AS BIGINT) AS total_vuelos,
       CASE WHEN count(delay_mins) > 0 THEN CAST(sign(sum(delay_mins)::HUGEINT) * ((200 * abs(sum(delay_mins)::HUGEINT) + count(delay_mins)) // (2 * count(delay_mins))) AS DOUBLE) / 100 END AS delay_medio
FROM seasoned s LEFT JOIN airports a ON s.departure_airport = a.airport_code
GROUP BY a.country, s.season_year
ORDER BY a.country NULLS LAST, s.season_year NULLS LAST
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'update_cadence_by_airport' AS report_name, CAST((SELECT count(*) FROM (
WITH ordered AS (
    SELECT *, lag(updated_at) OVER (
        PARTITION BY unique_identifier
        ORDER BY updated_at ASC NULLS LAST, airline_code ASC NULLS LAST,
                 departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                 local_departure ASC NULLS LAST, local_actual_departure ASC NULLS LAST,
                 local_arrival ASC NULLS LAST, local_actual_arrival ASC NULLS LAST,
                 delay_mins ASC NULLS LAST, arrival_status ASC NULLS LAST,
                 created_at ASC NULLS LAST, status ASC NULLS LAST,
                 departure_delay ASC NULLS LAST, arrival_delay ASC NULLS LAST) AS prev_updated_at
    FROM flight_snapshots
),
kept AS (
    SELECT unique_identifier, departure_airport,
           epoch_us(updated_at) - epoch_us(prev_updated_at) AS gap_us
    FROM ordered WHERE prev_updated_at IS NOT NULL
)
SELECT k.departure_airport, a.airport_name, a.country,
       CAST(count(DISTINCT k.unique_identifier) AS BIGINT) AS total_vuelos,
       CAST(CASE WHEN count(gap_us) > 0
            THEN (2 * sum(gap_us)::HUGEINT + count(gap_us)) // (2 * count(gap_us)) END AS BIGINT)
           AS frecuencia_media_actualizacion_us
FROM kept k LEFT JOIN airports a ON k.departure_airport = a.airport_code
GROUP BY k.departure_airport, a.airport_name, a.country
ORDER BY k.departure_airport NULLS LAST
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'identifier_consistency' AS report_name, CAST((SELECT count(*) FROM (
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
checked AS (
    SELECT unique_identifier, airline_code, departure_airport, arrival_airport,
           local_departure, created_at, updated_at,
           split_part(unique_identifier, '-', 1) AS id_airline_code,
           split_part(unique_identifier, '-', 2) AS id_flight_number,
           split_part(unique_identifier, '-', 3) AS id_date_flight,
           split_part(unique_identifier, '-', 4) AS id_departure_airport,
           split_part(unique_identifier, '-', 5) AS id_arrival_airport,
           CAST(CASE WHEN split_part(unique_identifier, '-', 1) = airline_code
                      AND split_part(unique_identifier, '-', 3)
                          = strftime(coalesce(local_departure, created_at), '%Y%m%d')
                      AND split_part(unique_identifier, '-', 4) = departure_airport
                      AND split_part(unique_identifier, '-', 5) = arrival_airport
                THEN 1 ELSE 0 END AS INTEGER) AS is_consistent
    FROM latest
)
SELECT * FROM checked
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'inconsistent_flight_count' AS report_name, CAST((SELECT count(*) FROM (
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
checked AS (
    SELECT unique_identifier, airline_code, departure_airport, arrival_airport,
           local_departure, created_at, updated_at,
           split_part(unique_identifier, '-', 1) AS id_airline_code,
           split_part(unique_identifier, '-', 2) AS id_flight_number,
           split_part(unique_identifier, '-', 3) AS id_date_flight,
           split_part(unique_identifier, '-', 4) AS id_departure_airport,
           split_part(unique_identifier, '-', 5) AS id_arrival_airport,
           CAST(CASE WHEN split_part(unique_identifier, '-', 1) = airline_code
                      AND split_part(unique_identifier, '-', 3)
                          = strftime(coalesce(local_departure, created_at), '%Y%m%d')
                      AND split_part(unique_identifier, '-', 4) = departure_airport
                      AND split_part(unique_identifier, '-', 5) = arrival_airport
                THEN 1 ELSE 0 END AS INTEGER) AS is_consistent
    FROM latest
)
SELECT CAST(count(*) AS BIGINT) AS total_vuelos_no_consistentes FROM checked WHERE is_consistent = 0
)) AS BIGINT) AS row_count
UNION ALL
SELECT 'inconsistent_by_airline' AS report_name, CAST((SELECT count(*) FROM (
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
checked AS (
    SELECT unique_identifier, airline_code, departure_airport, arrival_airport,
           local_departure, created_at, updated_at,
           split_part(unique_identifier, '-', 1) AS id_airline_code,
           split_part(unique_identifier, '-', 2) AS id_flight_number,
           split_part(unique_identifier, '-', 3) AS id_date_flight,
           split_part(unique_identifier, '-', 4) AS id_departure_airport,
           split_part(unique_identifier, '-', 5) AS id_arrival_airport,
           CAST(CASE WHEN split_part(unique_identifier, '-', 1) = airline_code
                      AND split_part(unique_identifier, '-', 3)
                          = strftime(coalesce(local_departure, created_at), '%Y%m%d')
                      AND split_part(unique_identifier, '-', 4) = departure_airport
                      AND split_part(unique_identifier, '-', 5) = arrival_airport
                THEN 1 ELSE 0 END AS INTEGER) AS is_consistent
    FROM latest
)
SELECT al.name, CAST(count(*) AS BIGINT) AS total_vuelos_no_consistentes
FROM checked c LEFT JOIN airlines al ON c.airline_code = al.airline_code
WHERE c.is_consistent = 0
GROUP BY al.name
ORDER BY total_vuelos_no_consistentes DESC, al.name NULLS LAST
)) AS BIGINT) AS row_count
