-- Every vehicle reading located along the corridor.
WITH p AS (SELECT id, device_id, timestamp, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[1]') AS DOUBLE) END AS lon FROM vehicle_readings)
SELECT id, device_id, timestamp, lat, lon, (((lat) - 19.0760) * (21.1702 - 19.0760) + ((lon) - 72.8777) * (72.8311 - 72.8777)) / ((21.1702 - 19.0760) * (21.1702 - 19.0760) + (72.8311 - 72.8777) * (72.8311 - 72.8777)) AS progress,
       CAST(round((((lat) - 19.0760) * (21.1702 - 19.0760) + ((lon) - 72.8777) * (72.8311 - 72.8777)) / ((21.1702 - 19.0760) * (21.1702 - 19.0760) + (72.8311 - 72.8777) * (72.8311 - 72.8777)) * 100) AS INTEGER) AS step, abs(((lat) - 19.0760) * (72.8311 - 72.8777) - ((lon) - 72.8777) * (21.1702 - 19.0760)) / sqrt((21.1702 - 19.0760) * (21.1702 - 19.0760) + (72.8311 - 72.8777) * (72.8311 - 72.8777)) AS deviation
FROM p
