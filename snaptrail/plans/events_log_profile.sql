-- Events, distinct users and users with several events; always one row.
WITH per_key AS (SELECT user_id, count(*) AS n FROM events GROUP BY user_id)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
       CAST(count(user_id) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys
FROM per_key
