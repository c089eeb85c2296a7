-- Ten routes with the most latest flights.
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
routes AS (
    SELECT departure_airport, arrival_airport, count(*) AS flights
    FROM latest
    WHERE unique_identifier IS NOT NULL AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
    GROUP BY departure_airport, arrival_airport
)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, departure_airport, arrival_airport) AS INTEGER) AS rank_no,
       departure_airport, arrival_airport, CAST(flights AS BIGINT) AS flights
FROM routes
ORDER BY rank_no
LIMIT 10
