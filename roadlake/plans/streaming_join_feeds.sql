-- Five-way join of the parsed feed messages (repeated ids once) on device and time.
WITH vehicle AS (
  SELECT partition, "offset", CASE WHEN json_type(o, '$.id') <> 'NULL' THEN json_extract_string(o, '$.id') END AS id, CASE WHEN json_type(o, '$.device_id') <> 'NULL' THEN json_extract_string(o, '$.device_id') END AS device_id, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS timestamp, CASE WHEN json_type(o, '$.location') <> 'NULL' THEN json_extract_string(o, '$.location') END AS location, CASE WHEN json_type(o, '$.speed') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.speed') AS DOUBLE) END AS speed, CASE WHEN json_type(o, '$.direction') <> 'NULL' THEN json_extract_string(o, '$.direction') END AS direction, CASE WHEN json_type(o, '$.make') <> 'NULL' THEN json_extract_string(o, '$.make') END AS make, CASE WHEN json_type(o, '$.model') <> 'NULL' THEN json_extract_string(o, '$.model') END AS model, CASE WHEN json_type(o, '$.year') IN ('BIGINT','UBIGINT','HUGEINT') THEN try_cast(json_extract(o, '$.year') AS INTEGER) END AS year, CASE WHEN json_type(o, '$.fuelType') <> 'NULL' THEN json_extract_string(o, '$.fuelType') END AS fuelType
  FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages WHERE topic = 'vehical_data'))),
vehicle_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(id, '#' || partition || ':' || "offset"), timestamp
                                 ORDER BY partition, "offset") AS rn FROM vehicle) WHERE rn = 1),
gps AS (
  SELECT partition, "offset", CASE WHEN json_type(o, '$.id') <> 'NULL' THEN json_extract_string(o, '$.id') END AS id, CASE WHEN json_type(o, '$.device_id') <> 'NULL' THEN json_extract_string(o, '$.device_id') END AS device_id, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS timestamp, CASE WHEN json_type(o, '$.speed') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.speed') AS DOUBLE) END AS speed, CASE WHEN json_type(o, '$.direction') <> 'NULL' THEN json_extract_string(o, '$.direction') END AS direction, CASE WHEN json_type(o, '$.vehicleType') <> 'NULL' THEN json_extract_string(o, '$.vehicleType') END AS vehicleType
  FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages WHERE topic = 'gps_data'))),
gps_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(id, '#' || partition || ':' || "offset"), timestamp
                                 ORDER BY partition, "offset") AS rn FROM gps) WHERE rn = 1),
traffic AS (
  SELECT partition, "offset", CASE WHEN json_type(o, '$.id') <> 'NULL' THEN json_extract_string(o, '$.id') END AS id, CASE WHEN json_type(o, '$.device_id') <> 'NULL' THEN json_extract_string(o, '$.device_id') END AS device_id, CASE WHEN json_type(o, '$.camera_id') <> 'NULL' THEN json_extract_string(o, '$.camera_id') END AS camera_id, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS timestamp, CASE WHEN json_type(o, '$.snapshot') <> 'NULL' THEN json_extract_string(o, '$.snapshot') END AS snapshot
  FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages WHERE topic = 'traffic_data'))),
traffic_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(id, '#' || partition || ':' || "offset"), timestamp
                                 ORDER BY partition, "offset") AS rn FROM traffic) WHERE rn = 1),
weather AS (
  SELECT partition, "offset", CASE WHEN json_type(o, '$.id') <> 'NULL' THEN json_extract_string(o, '$.id') END AS id, CASE WHEN json_type(o, '$.device_id') <> 'NULL' THEN json_extract_string(o, '$.device_id') END AS device_id, CASE WHEN json_type(o, '$.location') <> 'NULL' THEN json_extract_string(o, '$.location') END AS location, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS timestamp, CASE WHEN json_type(o, '$.temperature') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.temperature') AS DOUBLE) END AS temperature, CASE WHEN json_type(o, '$.humidity') IN ('BIGINT','UBIGINT','HUGEINT') THEN try_cast(json_extract(o, '$.humidity') AS INTEGER) END AS humidity, CASE WHEN json_type(o, '$.windSpeed') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.windSpeed') AS DOUBLE) END AS windSpeed, CASE WHEN json_type(o, '$.precipitation') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.precipitation') AS DOUBLE) END AS precipitation, CASE WHEN json_type(o, '$.airQualityIndex') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.airQualityIndex') AS DOUBLE) END AS airQualityIndex, CASE WHEN json_type(o, '$.weatherCondition') <> 'NULL' THEN json_extract_string(o, '$.weatherCondition') END AS weatherCondition
  FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages WHERE topic = 'weather_data'))),
weather_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(id, '#' || partition || ':' || "offset"), timestamp
                                 ORDER BY partition, "offset") AS rn FROM weather) WHERE rn = 1),
emergency AS (
  SELECT partition, "offset", CASE WHEN json_type(o, '$.id') <> 'NULL' THEN json_extract_string(o, '$.id') END AS id, CASE WHEN json_type(o, '$.device_id') <> 'NULL' THEN json_extract_string(o, '$.device_id') END AS device_id, CASE WHEN json_type(o, '$.incidentId') <> 'NULL' THEN json_extract_string(o, '$.incidentId') END AS incidentId, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS timestamp, CASE WHEN json_type(o, '$.location') <> 'NULL' THEN json_extract_string(o, '$.location') END AS location, CASE WHEN json_type(o, '$.type') <> 'NULL' THEN json_extract_string(o, '$.type') END AS type, CASE WHEN json_type(o, '$.status') <> 'NULL' THEN json_extract_string(o, '$.status') END AS status, CASE WHEN json_type(o, '$.description') <> 'NULL' THEN json_extract_string(o, '$.description') END AS description
  FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages WHERE topic = 'emergency_data'))),
emergency_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(id, '#' || partition || ':' || "offset"), timestamp
                                 ORDER BY partition, "offset") AS rn FROM emergency) WHERE rn = 1),
v AS (SELECT * FROM vehicle_d WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT * FROM gps_d WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
t AS (SELECT * FROM traffic_d WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
w AS (SELECT * FROM weather_d WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
e AS (SELECT * FROM emergency_d WHERE device_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT v.device_id, v.timestamp, v.id AS vehicle_id, g.id AS gps_id, t.id AS traffic_id,
       w.id AS weather_id, e.id AS emergency_id, v.location, v.speed, g.speed AS gps_speed,
       v.direction AS vehicle_direction, g.direction AS gps_direction, v.make, v.model, v.year,
       v.fuelType, g.vehicleType, t.camera_id, t.snapshot, w.location AS weather_location,
       w.temperature, w.humidity, w.windSpeed, w.precipitation, w.airQualityIndex,
       w.weatherCondition, e.incidentId, e.type, e.status, e.location AS emergency_location,
       e.description
FROM v
JOIN g ON g.device_id = v.device_id AND g.timestamp = v.timestamp
JOIN t ON t.device_id = v.device_id AND t.timestamp = v.timestamp
JOIN w ON w.device_id = v.device_id AND w.timestamp = v.timestamp
JOIN e ON e.device_id = v.device_id AND e.timestamp = v.timestamp
