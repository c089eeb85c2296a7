-- Mean delay between actual arrival and its first report, by airline.
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY unique_identifier ORDER BY updated_at ASC NULLS LAST, airline_code ASC NULLS LAST,
                 departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                 local_departure ASC NULLS LAST, local_actual_departure ASC NULLS LAST,
                 local_arrival ASC NULLS LAST, local_actual_arrival ASC NULLS LAST,
                 delay_mins ASC NULLS LAST, arrival_status ASC NULLS LAST,
                 created_at ASC NULLS LAST, status ASC NULLS LAST,
                 departure_delay ASC NULLS LAST, arrival_delay ASC NULLS LAST) AS pos
    FROM flight_snapshots
    WHERE unique_identifier IS NOT NULL AND local_actual_arrival IS NOT NULL AND updated_at IS NOT NULL
),
firsts AS (
    SELECT airline_code, epoch_us(updated_at) - epoch_us(local_actual_arrival) AS latency
    FROM ordered WHERE pos = 1
)
SELECT airline_code, CAST(count(*) AS BIGINT) AS flights,
       CAST(sign(sum(latency)::HUGEINT) * ((2 * abs(sum(latency)::HUGEINT) + count(*)) // (2 * count(*))) AS BIGINT)
           AS mean_latency_us
FROM firsts GROUP BY airline_code
