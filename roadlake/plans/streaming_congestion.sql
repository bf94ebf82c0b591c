-- Closed camera-minutes with mean speed below 60 and at least 3 sightings.
WITH traffic0 AS (
  SELECT partition, "offset", CASE WHEN json_type(o, '$.id') <> 'NULL' THEN json_extract_string(o, '$.id') END AS id, CASE WHEN json_type(o, '$.device_id') <> 'NULL' THEN json_extract_string(o, '$.device_id') END AS device_id, CASE WHEN json_type(o, '$.camera_id') <> 'NULL' THEN json_extract_string(o, '$.camera_id') END AS camera_id, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS timestamp, CASE WHEN json_type(o, '$.snapshot') <> 'NULL' THEN json_extract_string(o, '$.snapshot') END AS snapshot
  FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages WHERE topic = 'traffic_data'))),
cam AS (
  SELECT t.partition, t."offset",
         coalesce(CASE WHEN json_type(t.o, '$.camera_id') = 'VARCHAR' THEN json_extract_string(t.o, '$.camera_id') END,
                  k.self_key) AS cam
  FROM (SELECT partition, "offset", o FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages WHERE topic = 'traffic_data'))) t
  LEFT JOIN (SELECT partition, "offset", min(key) AS self_key
             FROM (SELECT partition, "offset", o, unnest(json_keys(o)) AS key
                   FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages WHERE topic = 'traffic_data')) WHERE o IS NOT NULL)
             WHERE key NOT IN ('id', 'device_id', 'timestamp', 'snapshot')
               AND json_type(o, '$."' || key || '"') = 'VARCHAR' AND json_extract_string(o, '$."' || key || '"') = key
             GROUP BY ALL) k ON k.partition = t.partition AND k."offset" = t."offset"),
traffic AS (SELECT traffic0.* REPLACE (cam.cam AS camera_id) FROM traffic0 JOIN cam USING (partition, "offset")),
traffic_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(id, '#' || partition || ':' || "offset"), timestamp
                                 ORDER BY partition, "offset") AS rn FROM traffic) WHERE rn = 1),
vehicle AS (
  SELECT partition, "offset", CASE WHEN json_type(o, '$.id') <> 'NULL' THEN json_extract_string(o, '$.id') END AS id, CASE WHEN json_type(o, '$.device_id') <> 'NULL' THEN json_extract_string(o, '$.device_id') END AS device_id, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS timestamp, CASE WHEN json_type(o, '$.location') <> 'NULL' THEN json_extract_string(o, '$.location') END AS location, CASE WHEN json_type(o, '$.speed') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.speed') AS DOUBLE) END AS speed, CASE WHEN json_type(o, '$.direction') <> 'NULL' THEN json_extract_string(o, '$.direction') END AS direction, CASE WHEN json_type(o, '$.make') <> 'NULL' THEN json_extract_string(o, '$.make') END AS make, CASE WHEN json_type(o, '$.model') <> 'NULL' THEN json_extract_string(o, '$.model') END AS model, CASE WHEN json_type(o, '$.year') IN ('BIGINT','UBIGINT','HUGEINT') THEN try_cast(json_extract(o, '$.year') AS INTEGER) END AS year, CASE WHEN json_type(o, '$.fuelType') <> 'NULL' THEN json_extract_string(o, '$.fuelType') END AS fuelType
  FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages WHERE topic = 'vehical_data'))),
vehicle_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(id, '#' || partition || ':' || "offset"), timestamp
                                 ORDER BY partition, "offset") AS rn FROM vehicle) WHERE rn = 1),
wm AS (SELECT min(w) AS w FROM (SELECT (epoch_us(max(timestamp)) // 1000) * 1000 - 120000000 AS w FROM traffic UNION ALL SELECT (epoch_us(max(timestamp)) // 1000) * 1000 - 120000000 AS w FROM vehicle)),
s AS (SELECT t.camera_id, t.timestamp, v.speed FROM traffic_d t JOIN vehicle_d v
      ON v.device_id = t.device_id AND v.timestamp = t.timestamp
      WHERE t.camera_id IS NOT NULL AND t.device_id IS NOT NULL AND t.timestamp IS NOT NULL),
tw AS (SELECT camera_id, to_timestamp((epoch_us(timestamp) // 60000000) * 60) AS window_start, to_timestamp((epoch_us(timestamp) // 60000000) * 60) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS sightings, avg(speed) AS mean_speed, min(speed) AS min_speed, max(speed) AS max_speed
FROM s GROUP BY ALL)
SELECT tw.* FROM tw, wm WHERE epoch_us(window_end) <= wm.w AND mean_speed < 60 AND sightings >= 3
