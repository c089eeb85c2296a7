-- Flights whose arrival airport takes more than one value.
WITH ordered AS (
    SELECT unique_identifier, arrival_airport,
           row_number() OVER (PARTITION BY unique_identifier ORDER BY updated_at ASC NULLS LAST, airline_code ASC NULLS LAST,
                 departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                 local_departure ASC NULLS LAST, local_actual_departure ASC NULLS LAST,
                 local_arrival ASC NULLS LAST, local_actual_arrival ASC NULLS LAST,
                 delay_mins ASC NULLS LAST, arrival_status ASC NULLS LAST,
                 created_at ASC NULLS LAST, status ASC NULLS LAST,
                 departure_delay ASC NULLS LAST, arrival_delay ASC NULLS LAST) AS pos_asc,
           row_number() OVER (PARTITION BY unique_identifier ORDER BY updated_at DESC NULLS FIRST, airline_code DESC NULLS FIRST,
                 departure_airport DESC NULLS FIRST, arrival_airport DESC NULLS FIRST,
                 local_departure DESC NULLS FIRST, local_actual_departure DESC NULLS FIRST,
                 local_arrival DESC NULLS FIRST, local_actual_arrival DESC NULLS FIRST,
                 delay_mins DESC NULLS FIRST, arrival_status DESC NULLS FIRST,
                 created_at DESC NULLS FIRST, status DESC NULLS FIRST,
                 departure_delay DESC NULLS FIRST, arrival_delay DESC NULLS FIRST) AS pos_desc
    FROM flight_snapshots
    WHERE unique_identifier IS NOT NULL AND arrival_airport IS NOT NULL
)
SELECT unique_identifier, CAST(count(DISTINCT arrival_airport) AS BIGINT) AS arrival_airports,
       max(arrival_airport) FILTER (WHERE pos_asc = 1) AS first_arrival_airport,
       max(arrival_airport) FILTER (WHERE pos_desc = 1) AS last_arrival_airport
FROM ordered GROUP BY unique_identifier HAVING count(DISTINCT arrival_airport) > 1
