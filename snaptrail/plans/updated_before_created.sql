-- Snapshots updated strictly before creation.
SELECT * FROM flight_snapshots WHERE updated_at < created_at
