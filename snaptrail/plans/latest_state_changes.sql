-- Flights whose latest state the delivery inserts or alters.
WITH old_ranked AS (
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
old AS (SELECT * EXCLUDE (rn) FROM old_ranked WHERE rn = 1),
new_ranked AS (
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
new AS (SELECT * EXCLUDE (rn) FROM new_ranked WHERE rn = 1)
SELECT n.unique_identifier,
       CASE WHEN o.present IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       o.updated_at AS old_updated_at, n.updated_at AS new_updated_at,
       o.arrival_status AS old_arrival_status, n.arrival_status AS new_arrival_status
FROM new n
LEFT JOIN (SELECT *, true AS present FROM old) o ON n.unique_identifier IS NOT DISTINCT FROM o.unique_identifier
WHERE o.present IS NULL OR n.unique_identifier IS DISTINCT FROM o.unique_identifier OR n.airline_code IS DISTINCT FROM o.airline_code OR n.departure_airport IS DISTINCT FROM o.departure_airport OR n.arrival_airport IS DISTINCT FROM o.arrival_airport OR n.local_departure IS DISTINCT FROM o.local_departure OR n.local_actual_departure IS DISTINCT FROM o.local_actual_departure OR n.local_arrival IS DISTINCT FROM o.local_arrival OR n.local_actual_arrival IS DISTINCT FROM o.local_actual_arrival OR n.delay_mins IS DISTINCT FROM o.delay_mins OR n.arrival_status IS DISTINCT FROM o.arrival_status OR n.created_at IS DISTINCT FROM o.created_at OR n.updated_at IS DISTINCT FROM o.updated_at OR n.status IS DISTINCT FROM o.status OR n.departure_delay IS DISTINCT FROM o.departure_delay OR n.arrival_delay IS DISTINCT FROM o.arrival_delay
