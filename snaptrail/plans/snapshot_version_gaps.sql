-- Each snapshot with its flight's previous snapshot time and the gap.
WITH ordered AS (
    SELECT unique_identifier, departure_airport, updated_at,
           lag(updated_at) OVER (PARTITION BY unique_identifier ORDER BY updated_at ASC NULLS LAST, airline_code ASC NULLS LAST,
                 departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                 local_departure ASC NULLS LAST, local_actual_departure ASC NULLS LAST,
                 local_arrival ASC NULLS LAST, local_actual_arrival ASC NULLS LAST,
                 delay_mins ASC NULLS LAST, arrival_status ASC NULLS LAST,
                 created_at ASC NULLS LAST, status ASC NULLS LAST,
                 departure_delay ASC NULLS LAST, arrival_delay ASC NULLS LAST) AS previous_updated_at
    FROM flight_snapshots
)
SELECT unique_identifier, departure_airport, updated_at, previous_updated_at,
       epoch_us(updated_at) - epoch_us(previous_updated_at) AS gap_us
FROM ordered WHERE previous_updated_at IS NOT NULL
