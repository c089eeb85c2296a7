-- Rows of flights whose non-NULL identifier occurs on exactly 1 row(s).
SELECT f.*
FROM flight_snapshots f
JOIN (SELECT unique_identifier FROM flight_snapshots
      WHERE unique_identifier IS NOT NULL
      GROUP BY unique_identifier HAVING count(*) = 1) k
  ON f.unique_identifier = k.unique_identifier
