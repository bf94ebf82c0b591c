-- Closed 5-minute weather windows per condition over weather messages (repeated ids once).
WITH weather AS (
  SELECT partition, "offset", CASE WHEN json_type(o, '$.id') <> 'NULL' THEN json_extract_string(o, '$.id') END AS id, CASE WHEN json_type(o, '$.device_id') <> 'NULL' THEN json_extract_string(o, '$.device_id') END AS device_id, CASE WHEN json_type(o, '$.location') <> 'NULL' THEN json_extract_string(o, '$.location') END AS location, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS timestamp, CASE WHEN json_type(o, '$.temperature') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.temperature') AS DOUBLE) END AS temperature, CASE WHEN json_type(o, '$.humidity') IN ('BIGINT','UBIGINT','HUGEINT') THEN try_cast(json_extract(o, '$.humidity') AS INTEGER) END AS humidity, CASE WHEN json_type(o, '$.windSpeed') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.windSpeed') AS DOUBLE) END AS windSpeed, CASE WHEN json_type(o, '$.precipitation') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.precipitation') AS DOUBLE) END AS precipitation, CASE WHEN json_type(o, '$.airQualityIndex') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.airQualityIndex') AS DOUBLE) END AS airQualityIndex, CASE WHEN json_type(o, '$.weatherCondition') <> 'NULL' THEN json_extract_string(o, '$.weatherCondition') END AS weatherCondition
  FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages WHERE topic = 'weather_data'))),
weather_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(id, '#' || partition || ':' || "offset"), timestamp
                                 ORDER BY partition, "offset") AS rn FROM weather) WHERE rn = 1),
wm AS (SELECT min(w) AS w FROM (SELECT (epoch_us(max(timestamp)) // 1000) * 1000 - 120000000 AS w FROM weather)),
w AS (SELECT * FROM weather_d WHERE timestamp IS NOT NULL),
a AS (SELECT to_timestamp((epoch_us(timestamp) // 300000000) * 300) AS window_start, to_timestamp((epoch_us(timestamp) // 300000000) * 300) + INTERVAL 5 MINUTE AS window_end,
       weatherCondition, count(*) AS readings, avg(temperature) AS mean_temperature,
       avg(humidity) AS mean_humidity, avg(precipitation) AS mean_precipitation,
       max(windSpeed) AS max_wind_speed, max(airQualityIndex) AS max_air_quality
FROM w GROUP BY ALL)
SELECT a.* FROM a, wm WHERE epoch_us(window_end) <= wm.w
