-- Number of flights having each number of snapshots.
WITH per_key AS (
    SELECT unique_identifier, count(*) AS n FROM flight_snapshots
    WHERE unique_identifier IS NOT NULL GROUP BY unique_identifier
)
SELECT CAST(n AS BIGINT) AS n_snapshots, CAST(count(*) AS BIGINT) AS flights FROM per_key GROUP BY n
