-- Quality rules that each flight breaks; flights that break none are published.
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
checked AS (
    SELECT unique_identifier, airline_code, departure_airport, arrival_airport,
           local_departure, created_at, updated_at,
           split_part(unique_identifier, '-', 1) AS id_airline_code,
           split_part(unique_identifier, '-', 2) AS id_flight_number,
           split_part(unique_identifier, '-', 3) AS id_date_flight,
           split_part(unique_identifier, '-', 4) AS id_departure_airport,
           split_part(unique_identifier, '-', 5) AS id_arrival_airport,
           CAST(CASE WHEN split_part(unique_identifier, '-', 1) = airline_code
                      AND split_part(unique_identifier, '-', 3)
                          = strftime(coalesce(local_departure, created_at), '%Y%m%d')
                      AND split_part(unique_identifier, '-', 4) = departure_airport
                      AND split_part(unique_identifier, '-', 5) = arrival_airport
                THEN 1 ELSE 0 END AS INTEGER) AS is_consistent
    FROM latest
),
histories AS (
    SELECT unique_identifier, count(DISTINCT created_at) > 1 AS created_at_conflict,
           coalesce(bool_or(updated_at < created_at), false) AS updated_before_created
    FROM flight_snapshots GROUP BY unique_identifier
)
SELECT h.unique_identifier, h.created_at_conflict, h.updated_before_created,
       c.is_consistent = 0 AS inconsistent_identifier,
       NOT (h.created_at_conflict OR h.updated_before_created OR c.is_consistent = 0) AS published
FROM histories h JOIN checked c ON h.unique_identifier IS NOT DISTINCT FROM c.unique_identifier
