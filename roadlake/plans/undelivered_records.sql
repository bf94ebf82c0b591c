-- Sent (topic, key) pairs never received; attempts and the latest report's error.
-- A success and a failure reported at the same instant count as a success.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key
                               ORDER BY reported_at DESC, (error IS NULL) DESC, error DESC) AS rn
  FROM delivery_reports WHERE key IS NOT NULL),
s AS (
  SELECT topic, key, min(reported_at) AS first_attempt, count(*) AS attempts,
         max(CASE WHEN rn = 1 THEN error END) AS last_error
  FROM d GROUP BY ALL),
r AS (SELECT DISTINCT topic, decode(key) AS key FROM feed_messages WHERE key IS NOT NULL)
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.topic = s.topic AND r.key = s.key)
