-- Mean delay per departure country against what its airlines and seasons show in all countries.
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
),
joined AS (
    SELECT a.country, s.delay_mins, avg(s.delay_mins) OVER (PARTITION BY s.airline_code, s.season_year) AS expected
    FROM seasoned s LEFT JOIN airports a ON s.departure_airport = a.airport_code
    WHERE s.delay_mins IS NOT NULL
)
SELECT country, CAST(count(*) AS BIGINT) AS flights, avg(delay_mins) AS mean_delay, avg(expected) AS expected_delay,
       round(avg(delay_mins) - avg(expected), 6) AS excess_delay
FROM joined GROUP BY country
