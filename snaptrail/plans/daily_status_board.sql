-- Flights by arrival status as known at the end of each day with snapshots.
WITH days AS (SELECT DISTINCT CAST(updated_at AS DATE) AS board_date FROM flight_snapshots WHERE updated_at IS NOT NULL),
day_ends AS (
    SELECT unique_identifier, arrival_status, CAST(updated_at AS DATE) AS from_date,
           row_number() OVER (PARTITION BY unique_identifier, CAST(updated_at AS DATE)
        ORDER BY updated_at DESC NULLS FIRST, airline_code DESC NULLS FIRST,
                 departure_airport DESC NULLS FIRST, arrival_airport DESC NULLS FIRST,
                 local_departure DESC NULLS FIRST, local_actual_departure DESC NULLS FIRST,
                 local_arrival DESC NULLS FIRST, local_actual_arrival DESC NULLS FIRST,
                 delay_mins DESC NULLS FIRST, arrival_status DESC NULLS FIRST,
                 created_at DESC NULLS FIRST, status DESC NULLS FIRST,
                 departure_delay DESC NULLS FIRST, arrival_delay DESC NULLS FIRST) AS rn
    FROM flight_snapshots WHERE updated_at IS NOT NULL
),
states AS (
    SELECT *, lead(from_date) OVER (PARTITION BY unique_identifier ORDER BY from_date) AS to_date
    FROM day_ends WHERE rn = 1
)
SELECT board_date, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE arrival_status = 'CX') AS BIGINT) AS cx,
       CAST(count(*) FILTER (WHERE arrival_status = 'DY') AS BIGINT) AS dy,
       CAST(count(*) FILTER (WHERE arrival_status = 'EY') AS BIGINT) AS ey,
       CAST(count(*) FILTER (WHERE arrival_status = 'NS') AS BIGINT) AS ns,
       CAST(count(*) FILTER (WHERE arrival_status = 'OT') AS BIGINT) AS ot,
       CAST(count(*) FILTER (WHERE arrival_status IS NULL) AS BIGINT) AS no_status
FROM days JOIN states ON from_date <= board_date AND (to_date IS NULL OR to_date > board_date)
GROUP BY board_date
