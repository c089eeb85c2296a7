-- Error of announced delays against the final delay, by whole hours before the arrival.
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
SELECT CAST((epoch_us(l.local_actual_arrival) - epoch_us(f.updated_at)) // 3600000000 AS BIGINT) AS hours_before,
       CAST(count(*) AS BIGINT) AS estimates,
       avg(CAST(f.delay_mins AS BIGINT) - l.delay_mins) AS mean_error,
       avg(abs(CAST(f.delay_mins AS BIGINT) - l.delay_mins)) AS mean_abs_error
FROM flight_snapshots f JOIN latest l ON f.unique_identifier = l.unique_identifier
WHERE f.delay_mins IS NOT NULL AND l.delay_mins IS NOT NULL AND f.updated_at < l.local_actual_arrival
GROUP BY 1
