-- Share of coded latest statuses that are on time, by airline and scheduled month.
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
SELECT airline_code, strftime(coalesce(local_departure, created_at), '%Y-%m') AS flight_month,
       CAST(count(*) AS BIGINT) AS coded_flights,
       CAST(count(*) FILTER (WHERE arrival_status = 'OT') AS BIGINT) AS on_time,
       count(*) FILTER (WHERE arrival_status = 'OT')::DOUBLE / count(*) AS on_time_share
FROM latest
WHERE arrival_status IN ('CX', 'DY', 'EY', 'NS', 'OT')
GROUP BY 1, 2
