-- Delivery rows counted as resent, new flight, newer snapshot or stale.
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
d AS (SELECT *, row_number() OVER () AS rid FROM snapshot_delta),
flags AS (
    SELECT d.rid,
           EXISTS (SELECT 1 FROM flight_snapshots s WHERE s.unique_identifier IS NOT DISTINCT FROM d.unique_identifier AND s.airline_code IS NOT DISTINCT FROM d.airline_code AND s.departure_airport IS NOT DISTINCT FROM d.departure_airport AND s.arrival_airport IS NOT DISTINCT FROM d.arrival_airport AND s.local_departure IS NOT DISTINCT FROM d.local_departure AND s.local_actual_departure IS NOT DISTINCT FROM d.local_actual_departure AND s.local_arrival IS NOT DISTINCT FROM d.local_arrival AND s.local_actual_arrival IS NOT DISTINCT FROM d.local_actual_arrival AND s.delay_mins IS NOT DISTINCT FROM d.delay_mins AND s.arrival_status IS NOT DISTINCT FROM d.arrival_status AND s.created_at IS NOT DISTINCT FROM d.created_at AND s.updated_at IS NOT DISTINCT FROM d.updated_at AND s.status IS NOT DISTINCT FROM d.status AND s.departure_delay IS NOT DISTINCT FROM d.departure_delay AND s.arrival_delay IS NOT DISTINCT FROM d.arrival_delay) AS resent,
           EXISTS (SELECT 1 FROM flight_snapshots s WHERE s.unique_identifier IS NOT DISTINCT FROM d.unique_identifier) AS known
    FROM d
),
pairs AS (
    SELECT d.rid, 1 AS is_delta, d.* EXCLUDE (rid) FROM d
    UNION ALL
    SELECT d.rid, 0 AS is_delta, l.* FROM d JOIN latest l ON l.unique_identifier IS NOT DISTINCT FROM d.unique_identifier
),
pair_rank AS (
    SELECT rid, is_delta, row_number() OVER (PARTITION BY rid ORDER BY updated_at DESC NULLS FIRST, airline_code DESC NULLS FIRST,
                 departure_airport DESC NULLS FIRST, arrival_airport DESC NULLS FIRST,
                 local_departure DESC NULLS FIRST, local_actual_departure DESC NULLS FIRST,
                 local_arrival DESC NULLS FIRST, local_actual_arrival DESC NULLS FIRST,
                 delay_mins DESC NULLS FIRST, arrival_status DESC NULLS FIRST,
                 created_at DESC NULLS FIRST, status DESC NULLS FIRST,
                 departure_delay DESC NULLS FIRST, arrival_delay DESC NULLS FIRST, is_delta DESC) AS rn FROM pairs
),
classes AS (
    SELECT f.rid,
           CASE WHEN f.resent THEN 'resent'
                WHEN NOT f.known THEN 'new_flight'
                WHEN r.rn = 1 THEN 'newer'
                ELSE 'stale' END AS row_class
    FROM flags f JOIN pair_rank r ON r.rid = f.rid AND r.is_delta = 1
)
SELECT k.row_class, CAST(count(c.rid) AS BIGINT) AS rows
FROM (VALUES ('resent'), ('new_flight'), ('newer'), ('stale')) k(row_class)
LEFT JOIN classes c ON c.row_class = k.row_class
GROUP BY k.row_class
