-- Keys delivered at least twice to a topic; distinct payloads count NULL as a value.
SELECT topic, decode(key) AS key, count(*) AS copies,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM feed_messages WHERE key IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
