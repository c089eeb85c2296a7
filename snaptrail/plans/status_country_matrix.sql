-- Country-by-status counts of latest flights.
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
SELECT a.country,
       CAST(count(*) FILTER (WHERE l.arrival_status = 'CX') AS BIGINT) AS cx,
       CAST(count(*) FILTER (WHERE l.arrival_status = 'DY') AS BIGINT) AS dy,
       CAST(count(*) FILTER (WHERE l.arrival_status = 'EY') AS BIGINT) AS ey,
       CAST(count(*) FILTER (WHERE l.arrival_status = 'NS') AS BIGINT) AS ns,
       CAST(count(*) FILTER (WHERE l.arrival_status = 'OT') AS BIGINT) AS ot,
       CAST(count(*) FILTER (WHERE l.arrival_status IS NULL) AS BIGINT) AS no_status
FROM latest l LEFT JOIN airports a ON l.departure_airport = a.airport_code
GROUP BY a.country
