-- Mean total time that flights spend in each arrival status.
WITH spans AS (
    SELECT unique_identifier, arrival_status,
           epoch_us(lead(updated_at) OVER w) - epoch_us(updated_at) AS us
    FROM flight_snapshots
    WHERE unique_identifier IS NOT NULL AND updated_at IS NOT NULL
    WINDOW w AS (PARTITION BY unique_identifier ORDER BY updated_at ASC NULLS LAST, airline_code ASC NULLS LAST,
                 departure_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                 local_departure ASC NULLS LAST, local_actual_departure ASC NULLS LAST,
                 local_arrival ASC NULLS LAST, local_actual_arrival ASC NULLS LAST,
                 delay_mins ASC NULLS LAST, arrival_status ASC NULLS LAST,
                 created_at ASC NULLS LAST, status ASC NULLS LAST,
                 departure_delay ASC NULLS LAST, arrival_delay ASC NULLS LAST)
),
stays AS (
    SELECT unique_identifier, arrival_status, sum(us)::HUGEINT AS us
    FROM spans GROUP BY 1, 2 HAVING sum(us) > 0
)
SELECT arrival_status, CAST(count(*) AS BIGINT) AS flights,
       CAST((2 * sum(us)::HUGEINT + count(*)) // (2 * count(*)) AS BIGINT) AS mean_dwell_us
FROM stays GROUP BY arrival_status
