-- Rows, distinct flights and flights on two or more rows; always one row.
WITH per_key AS (
    SELECT unique_identifier, count(*) AS n FROM flight_snapshots GROUP BY unique_identifier
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_registros,
       CAST(count(unique_identifier) AS BIGINT) AS distinct_unique_flights,
       CAST(count(*) FILTER (WHERE unique_identifier IS NOT NULL AND n > 1) AS BIGINT)
           AS flights_more_than_one_record
FROM per_key
