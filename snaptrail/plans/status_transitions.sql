-- Counts of arrival status moves between consecutive snapshots.
WITH ordered AS (
    SELECT arrival_status,
           lag(arrival_status) OVER w AS from_status,
           row_number() OVER w AS pos
    FROM flight_snapshots
    WHERE unique_identifier IS NOT NULL
    WINDOW w AS (PARTITION BY unique_identifier ORDER BY updated_at ASC NULLS LAST, airline_code ASC NULLS LAST,
                 departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                 local_departure ASC NULLS LAST, local_actual_departure ASC NULLS LAST,
                 local_arrival ASC NULLS LAST, local_actual_arrival ASC NULLS LAST,
                 delay_mins ASC NULLS LAST, arrival_status ASC NULLS LAST,
                 created_at ASC NULLS LAST, status ASC NULLS LAST,
                 departure_delay ASC NULLS LAST, arrival_delay ASC NULLS LAST)
)
SELECT from_status, arrival_status AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM ordered WHERE pos > 1 GROUP BY 1, 2
