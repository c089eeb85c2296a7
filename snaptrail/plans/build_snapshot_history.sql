-- Distinct rows of the stored history and the delivery.
SELECT DISTINCT * FROM (SELECT * FROM flight_snapshots UNION ALL SELECT * FROM snapshot_delta)
