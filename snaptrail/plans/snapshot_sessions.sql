-- Update bursts per flight separated by more than two hours.
WITH dated AS (
    SELECT unique_identifier, updated_at,
           lag(updated_at) OVER (PARTITION BY unique_identifier ORDER BY updated_at) AS prev
    FROM flight_snapshots
    WHERE unique_identifier IS NOT NULL AND updated_at IS NOT NULL
),
marked AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR updated_at - prev > INTERVAL 2 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY unique_identifier ORDER BY updated_at
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM dated
)
SELECT unique_identifier, min(updated_at) AS session_start, max(updated_at) AS session_end,
       CAST(count(*) AS BIGINT) AS snapshots
FROM marked GROUP BY unique_identifier, session_no
