-- Mean gap between a user's consecutive events, by type of the later event.
WITH ordered AS (
    SELECT user_id, event_type, ts,
           lag(ts) OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, event_id ASC NULLS LAST,
               event_type ASC NULLS LAST, value ASC NULLS LAST, props ASC NULLS LAST) AS prev_ts
    FROM events
),
kept AS (
    SELECT user_id, event_type, epoch_us(ts) - epoch_us(prev_ts) AS gap_us FROM ordered WHERE prev_ts IS NOT NULL
)
SELECT event_type, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(CASE WHEN count(gap_us) > 0
            THEN (2 * sum(gap_us)::HUGEINT + count(gap_us)) // (2 * count(gap_us)) END AS BIGINT) AS mean_gap_us
FROM kept GROUP BY event_type
