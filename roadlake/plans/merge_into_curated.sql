-- Curated vehicle table upserted by id with the curated vehicle messages of the topic.
WITH target AS (
WITH r AS (SELECT *, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[1]') AS DOUBLE) END AS lon FROM (SELECT * FROM vehicle_readings) WHERE id IS NOT NULL AND timestamp IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, device_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, speed DESC NULLS LAST, direction DESC NULLS LAST, make DESC NULLS LAST, model DESC NULLS LAST, year DESC NULLS LAST, fuelType DESC NULLS LAST) AS rn FROM r)
SELECT id, device_id, timestamp, lat, lon, speed, direction, make, model, year, fuelType, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS date FROM p WHERE rn = 1
),
batch AS (
WITH r AS (SELECT *, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[1]') AS DOUBLE) END AS lon FROM (SELECT "offset", CASE WHEN json_type(o, '$.id') <> 'NULL' THEN json_extract_string(o, '$.id') END AS id, CASE WHEN json_type(o, '$.device_id') <> 'NULL' THEN json_extract_string(o, '$.device_id') END AS device_id, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS timestamp, CASE WHEN json_type(o, '$.location') <> 'NULL' THEN json_extract_string(o, '$.location') END AS location, CASE WHEN json_type(o, '$.speed') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(o, '$.speed') AS DOUBLE) END AS speed, CASE WHEN json_type(o, '$.direction') <> 'NULL' THEN json_extract_string(o, '$.direction') END AS direction, CASE WHEN json_type(o, '$.make') <> 'NULL' THEN json_extract_string(o, '$.make') END AS make, CASE WHEN json_type(o, '$.model') <> 'NULL' THEN json_extract_string(o, '$.model') END AS model, CASE WHEN json_type(o, '$.year') IN ('BIGINT','UBIGINT') THEN try_cast(json_extract(o, '$.year') AS INTEGER) END AS year, CASE WHEN json_type(o, '$.fuelType') <> 'NULL' THEN json_extract_string(o, '$.fuelType') END AS fuelType
FROM (SELECT "offset", CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o
      FROM (SELECT "offset", decode(value) AS v FROM feed_messages WHERE topic = 'vehical_data'))) WHERE id IS NOT NULL AND timestamp IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, "offset" DESC, device_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, speed DESC NULLS LAST, direction DESC NULLS LAST, make DESC NULLS LAST, model DESC NULLS LAST, year DESC NULLS LAST, fuelType DESC NULLS LAST) AS rn FROM r)
SELECT id, device_id, timestamp, lat, lon, speed, direction, make, model, year, fuelType, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS date FROM p WHERE rn = 1
)
SELECT id, device_id, timestamp, lat, lon, speed, direction, make, model, year, fuelType, date FROM target WHERE id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT id, device_id, timestamp, lat, lon, speed, direction, make, model, year, fuelType, date FROM batch
