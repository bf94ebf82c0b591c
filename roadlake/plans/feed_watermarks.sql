-- Latest parsed event time per topic and the 2-minute watermark behind it.
WITH m AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'
                 THEN v END AS o
  FROM (SELECT *, decode(value) AS v FROM feed_messages)),
p AS (SELECT topic, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS event_time FROM m WHERE topic IN ('vehical_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data'))
SELECT topic, max(event_time) AS max_event_time, max(event_time) - INTERVAL 2 MINUTE AS watermark
FROM p WHERE event_time IS NOT NULL GROUP BY topic
