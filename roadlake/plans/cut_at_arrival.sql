-- Each device's readings strictly before its first arrival (all if it never arrives).
WITH p AS (SELECT id, device_id, timestamp, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[1]') AS DOUBLE) END AS lon
           FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
f AS (SELECT device_id, min(CASE WHEN lat >= 21.1702 AND lon <= 72.8311 THEN timestamp END) AS first_arrival
      FROM p GROUP BY device_id)
SELECT p.id, p.device_id, p.timestamp, p.lat, p.lon
FROM p JOIN f USING (device_id)
WHERE f.first_arrival IS NULL OR p.timestamp < f.first_arrival
