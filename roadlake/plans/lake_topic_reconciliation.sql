-- Per topic: distinct record ids in both lake and topic, lake only, topic only.
WITH m AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'
                 THEN v END AS o
  FROM (SELECT *, decode(value) AS v FROM feed_messages)),
l AS (SELECT DISTINCT 'vehical_data' AS topic, id FROM vehicle_readings WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'gps_data' AS topic, id FROM gps_readings WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'traffic_data' AS topic, id FROM camera_sightings WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'weather_data' AS topic, id FROM weather_readings WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'emergency_data' AS topic, id FROM incident_reports WHERE id IS NOT NULL),
t AS (SELECT DISTINCT topic, CASE WHEN json_type(o, '$.id') <> 'NULL' THEN json_extract_string(o, '$.id') END AS id FROM m WHERE topic IN ('vehical_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data')),
t2 AS (SELECT * FROM t WHERE id IS NOT NULL),
topics AS (SELECT * FROM (VALUES ('vehical_data'), ('gps_data'), ('traffic_data'), ('weather_data'), ('emergency_data')) AS x(topic))
SELECT topics.topic,
       (SELECT count(*) FROM l WHERE l.topic = topics.topic
          AND EXISTS (SELECT 1 FROM t2 WHERE t2.topic = l.topic AND t2.id = l.id)) AS in_both,
       (SELECT count(*) FROM l WHERE l.topic = topics.topic
          AND NOT EXISTS (SELECT 1 FROM t2 WHERE t2.topic = l.topic AND t2.id = l.id)) AS lake_only,
       (SELECT count(*) FROM t2 WHERE t2.topic = topics.topic
          AND NOT EXISTS (SELECT 1 FROM l WHERE l.topic = t2.topic AND l.id = t2.id)) AS topic_only
FROM topics
