-- Mean gap between consecutive snapshots and contributing flights, by departure airport.
WITH ordered AS (
    SELECT *, lag(updated_at) OVER (
        PARTITION BY unique_identifier
        ORDER BY updated_at ASC NULLS LAST, airline_code ASC NULLS LAST,
                 departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                 local_departure ASC NULLS LAST, local_actual_departure ASC NULLS LAST,
                 local_arrival ASC NULLS LAST, local_actual_arrival ASC NULLS LAST,
                 delay_mins ASC NULLS LAST, arrival_status ASC NULLS LAST,
                 created_at ASC NULLS LAST, status ASC NULLS LAST,
                 departure_delay ASC NULLS LAST, arrival_delay ASC NULLS LAST) AS prev_updated_at
    FROM flight_snapshots
),
kept AS (
    SELECT unique_identifier, departure_airport,
           epoch_us(updated_at) - epoch_us(prev_updated_at) AS gap_us
    FROM ordered WHERE prev_updated_at IS NOT NULL
)
SELECT k.departure_airport, a.airport_name, a.country,
       CAST(count(DISTINCT k.unique_identifier) AS BIGINT) AS total_vuelos,
       CAST(CASE WHEN count(gap_us) > 0
            THEN (2 * sum(gap_us)::HUGEINT + count(gap_us)) // (2 * count(gap_us)) END AS BIGINT)
           AS frecuencia_media_actualizacion_us
FROM kept k LEFT JOIN airports a ON k.departure_airport = a.airport_code
GROUP BY k.departure_airport, a.airport_name, a.country
ORDER BY k.departure_airport NULLS LAST
