-- Vehicle messages behind the final watermark, strictly before the device's first arrival.
WITH vehicle AS (
  SELECT partition, "offset", CASE WHEN json_type(o, '$.id') <> 'NULL' THEN json_extract_string(o, '$.id') END AS id, CASE WHEN json_type(o, '$.device_id') <> 'NULL' THEN json_extract_string(o, '$.device_id') END AS device_id, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS timestamp, CASE WHEN json_type(o, '$.location') <> 'NULL' THEN json_extract_string(o, '$.location') END AS location, CASE WHEN json_type(o, '$.speed') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.speed') AS DOUBLE) END AS speed, CASE WHEN json_type(o, '$.direction') <> 'NULL' THEN json_extract_string(o, '$.direction') END AS direction, CASE WHEN json_type(o, '$.make') <> 'NULL' THEN json_extract_string(o, '$.make') END AS make, CASE WHEN json_type(o, '$.model') <> 'NULL' THEN json_extract_string(o, '$.model') END AS model, CASE WHEN json_type(o, '$.year') IN ('BIGINT','UBIGINT','HUGEINT') THEN try_cast(json_extract(o, '$.year') AS INTEGER) END AS year, CASE WHEN json_type(o, '$.fuelType') <> 'NULL' THEN json_extract_string(o, '$.fuelType') END AS fuelType
  FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages WHERE topic = 'vehical_data'))),
vehicle_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(id, '#' || partition || ':' || "offset"), timestamp
                                 ORDER BY partition, "offset") AS rn FROM vehicle) WHERE rn = 1),
wm AS (SELECT min(w) AS w FROM (SELECT (epoch_us(max(timestamp)) // 1000) * 1000 - 120000000 AS w FROM vehicle)),
p AS (SELECT id, device_id, timestamp, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[1]') AS DOUBLE) END AS lon FROM vehicle_d WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
f AS (SELECT device_id, min(CASE WHEN lat >= 21.1702 AND lon <= 72.8311 THEN timestamp END) AS first_arrival FROM p GROUP BY device_id)
SELECT p.id, p.device_id, p.timestamp, p.lat, p.lon FROM p JOIN f USING (device_id), wm
WHERE epoch_us(p.timestamp) <= wm.w AND (f.first_arrival IS NULL OR p.timestamp < f.first_arrival)
