-- Flights (NULL one group) with more than one distinct non-NULL created_at.
SELECT unique_identifier, CAST(count(DISTINCT created_at) AS BIGINT) AS created_at_distinct
FROM flight_snapshots
GROUP BY unique_identifier
HAVING count(DISTINCT created_at) > 1
