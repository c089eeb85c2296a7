-- Figures of the monthly delay report that differ once the delivery is counted.
WITH old_report AS (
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
    SELECT a.country, strftime(coalesce(l.local_departure, l.created_at), '%Y-%m') AS flight_month,
           CAST(count(*) AS BIGINT) AS total_vuelos, CASE WHEN count(delay_mins) > 0 THEN CAST(sign(sum(delay_mins)::HUGEINT) * ((200 * abs(sum(delay_mins)::HUGEINT) + count(delay_mins)) // (2 * count(delay_mins))) AS DOUBLE) / 100 END AS delay_medio
    FROM latest l LEFT JOIN airports a ON l.departure_airport = a.airport_code
    GROUP BY 1, 2
),
new_report AS (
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
        FROM (SELECT * FROM flight_snapshots UNION ALL SELECT * FROM snapshot_delta)
    ),
    latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
    SELECT a.country, strftime(coalesce(l.local_departure, l.created_at), '%Y-%m') AS flight_month,
           CAST(count(*) AS BIGINT) AS total_vuelos, CASE WHEN count(delay_mins) > 0 THEN CAST(sign(sum(delay_mins)::HUGEINT) * ((200 * abs(sum(delay_mins)::HUGEINT) + count(delay_mins)) // (2 * count(delay_mins))) AS DOUBLE) / 100 END AS delay_medio
    FROM latest l LEFT JOIN airports a ON l.departure_airport = a.airport_code
    GROUP BY 1, 2
)
SELECT coalesce(o.country, n.country) AS country, coalesce(o.flight_month, n.flight_month) AS flight_month,
       coalesce(o.total_vuelos, 0) AS old_vuelos, coalesce(n.total_vuelos, 0) AS new_vuelos,
       o.delay_medio AS old_delay, n.delay_medio AS new_delay
FROM old_report o FULL JOIN new_report n
  ON o.country IS NOT DISTINCT FROM n.country AND o.flight_month IS NOT DISTINCT FROM n.flight_month
WHERE o.total_vuelos IS DISTINCT FROM n.total_vuelos OR o.delay_medio IS DISTINCT FROM n.delay_medio
