-- Latest flights and mean delay by airline and season of the scheduled departure.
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
SELECT s.airline_code, a.name, s.season_year, CAST(count(*) AS BIGINT) AS total_vuelos,
       CASE WHEN count(delay_mins) > 0 THEN CAST(sign(sum(delay_mins)::HUGEINT) * ((200 * abs(sum(delay_mins)::HUGEINT) + count(delay_mins)) // (2 * count(delay_mins))) AS DOUBLE) / 100 END AS delay_medio
FROM seasoned s LEFT JOIN airlines a ON s.airline_code = a.airline_code
GROUP BY s.airline_code, a.name, s.season_year
