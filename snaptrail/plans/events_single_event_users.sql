-- Events of users who have exactly one event.
SELECT e.* FROM events e
JOIN (SELECT user_id FROM events WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) = 1) k
  ON e.user_id = k.user_id
