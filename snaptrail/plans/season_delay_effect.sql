-- The season with the worst mean delay per departure country, and the share of variation between seasons.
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
    SELECT a.country, s.season_year, CAST(s.delay_mins AS DOUBLE) AS d
    FROM seasoned s LEFT JOIN airports a ON s.departure_airport = a.airport_code
    WHERE s.delay_mins IS NOT NULL AND s.season_year IS NOT NULL
),
means AS (
    SELECT *, avg(d) OVER (PARTITION BY country) AS country_mean,
           avg(d) OVER (PARTITION BY country, season_year) AS season_mean
    FROM joined
),
worst AS (
    SELECT country, season_year,
           row_number() OVER (PARTITION BY country ORDER BY season_mean DESC, season_year) AS place
    FROM (SELECT DISTINCT country, season_year, season_mean FROM means)
),
effect AS (
    SELECT country, CAST(count(*) AS BIGINT) AS flights,
           CASE WHEN min(d) < max(d)
                THEN round(sum((season_mean - country_mean) ** 2) / sum((d - country_mean) ** 2), 6) END AS season_effect
    FROM means GROUP BY country
)
SELECT e.country, e.flights, w.season_year AS worst_season, e.season_effect
FROM effect e JOIN worst w ON e.country IS NOT DISTINCT FROM w.country AND w.place = 1
