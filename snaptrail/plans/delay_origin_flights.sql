-- Flights where chains of delay begin, the flights that each chain reaches, and the minutes passed on.
WITH RECURSIVE ranked AS (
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
flights AS (SELECT * FROM latest WHERE unique_identifier IS NOT NULL),
candidates AS (
    SELECT a.unique_identifier, a.arrival_airport, a.local_arrival, a.delay_mins,
           coalesce(a.local_arrival <= a.local_departure, false) AS lands_before_departure,
           d.unique_identifier AS next_identifier, d.departure_delay,
           row_number() OVER (PARTITION BY a.unique_identifier ORDER BY d.local_departure, d.unique_identifier) AS place
    FROM flights a JOIN flights d
      ON a.airline_code = d.airline_code AND a.arrival_airport = d.departure_airport
     AND a.unique_identifier <> d.unique_identifier
     AND d.local_departure BETWEEN a.local_arrival AND a.local_arrival + INTERVAL 24 HOUR
    WHERE a.local_actual_arrival IS NOT NULL AND a.delay_mins IS NOT NULL AND d.departure_delay IS NOT NULL
),
turnarounds AS (
    SELECT *, greatest(least(delay_mins, departure_delay), 0) AS carried FROM candidates WHERE place = 1
),
links AS (
    SELECT unique_identifier, next_identifier, carried FROM turnarounds
    WHERE delay_mins > 0 AND departure_delay > 0 AND NOT lands_before_departure
),
chains AS (
    SELECT unique_identifier, next_identifier, carried FROM links
    WHERE unique_identifier NOT IN (SELECT next_identifier FROM links)
    UNION ALL
    SELECT c.unique_identifier, l.next_identifier, l.carried
    FROM chains c JOIN links l ON c.next_identifier = l.unique_identifier
)
SELECT unique_identifier, CAST(count(*) AS BIGINT) AS flights_reached, CAST(sum(carried) AS BIGINT) AS carried_delay
FROM chains GROUP BY 1
