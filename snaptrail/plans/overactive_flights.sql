-- Identifiers with more than 50 snapshots.
SELECT unique_identifier, CAST(count(*) AS BIGINT) AS snapshots,
       min(updated_at) AS first_update, max(updated_at) AS last_update
FROM flight_snapshots WHERE unique_identifier IS NOT NULL
GROUP BY unique_identifier HAVING count(*) > 50
