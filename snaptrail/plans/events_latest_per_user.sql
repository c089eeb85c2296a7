-- Newest whole event of each user.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, event_id DESC NULLS FIRST,
        event_type DESC NULLS FIRST, value DESC NULLS FIRST, props DESC NULLS FIRST) AS rn
    FROM events
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
