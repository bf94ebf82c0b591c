-- incident_reports curated: complete rows, one per id (greatest timestamp), dated by UTC day.
WITH r AS (SELECT *, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[1]') AS DOUBLE) END AS lon FROM (SELECT * FROM incident_reports) WHERE id IS NOT NULL AND timestamp IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, device_id DESC NULLS LAST, incidentId DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, type DESC NULLS LAST, status DESC NULLS LAST, description DESC NULLS LAST) AS rn FROM r)
SELECT id, device_id, incidentId, timestamp, lat, lon, type, status, description, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS date FROM p WHERE rn = 1
