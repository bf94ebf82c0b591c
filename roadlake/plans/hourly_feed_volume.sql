-- Messages, distinct devices and late messages per topic and event hour.
WITH m AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'
                 THEN v END AS o
  FROM (SELECT *, decode(value) AS v FROM feed_messages)),
p AS (SELECT topic, timestamp AS broker_time, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS event_time, CASE WHEN json_type(o, '$.device_id') <> 'NULL' THEN json_extract_string(o, '$.device_id') END AS device_id FROM m
      WHERE topic IN ('vehical_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data'))
SELECT topic, to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS hour_start,
       count(*) AS messages, count(DISTINCT device_id) AS devices,
       count(CASE WHEN event_time IS NOT NULL
                   AND epoch_us(broker_time) - epoch_us(event_time) > 120000000 THEN 1 END) AS late
FROM p GROUP BY ALL
