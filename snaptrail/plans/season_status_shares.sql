-- Share of each arrival status per departure country and season, against the share over all seasons.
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
    SELECT a.country, s.season_year, s.arrival_status
    FROM seasoned s LEFT JOIN airports a ON s.departure_airport = a.airport_code
),
seasons AS (SELECT country, season_year, count(*) AS flights FROM joined GROUP BY ALL),
statuses AS (SELECT country, arrival_status, count(*) AS flights FROM joined GROUP BY ALL),
countries AS (SELECT country, count(*) AS flights FROM joined GROUP BY ALL),
cells AS (SELECT country, season_year, arrival_status, count(*) AS flights FROM joined GROUP BY ALL),
shares AS (
    SELECT e.country, e.season_year, t.arrival_status, CAST(coalesce(c.flights, 0) AS BIGINT) AS total_vuelos,
           coalesce(c.flights, 0) / e.flights AS status_share, t.flights / n.flights AS year_share
    FROM seasons e
    JOIN statuses t ON e.country IS NOT DISTINCT FROM t.country
    JOIN countries n ON e.country IS NOT DISTINCT FROM n.country
    LEFT JOIN cells c ON e.country IS NOT DISTINCT FROM c.country AND e.season_year IS NOT DISTINCT FROM c.season_year
         AND t.arrival_status IS NOT DISTINCT FROM c.arrival_status
)
SELECT *, status_share - year_share AS share_difference FROM shares
