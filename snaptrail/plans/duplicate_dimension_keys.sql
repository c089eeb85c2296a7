-- Dimension keys listed more than once.
SELECT 'airports' AS table_name, airport_code AS code, CAST(count(*) AS BIGINT) AS copies
FROM airports GROUP BY airport_code HAVING count(*) > 1
UNION ALL
SELECT 'airlines', airline_code, CAST(count(*) AS BIGINT)
FROM airlines GROUP BY airline_code HAVING count(*) > 1
