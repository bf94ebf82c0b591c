-- Readings, vehicles and mean speed per route step.
WITH p AS (SELECT * FROM (SELECT *, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[1]') AS DOUBLE) END AS lon
                          FROM (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL)) WHERE lat IS NOT NULL)
SELECT CAST(round((((lat) - 19.0760) * (21.1702 - 19.0760) + ((lon) - 72.8777) * (72.8311 - 72.8777)) / ((21.1702 - 19.0760) * (21.1702 - 19.0760) + (72.8311 - 72.8777) * (72.8311 - 72.8777)) * 100) AS INTEGER) AS step, count(*) AS readings, count(DISTINCT device_id) AS vehicles,
       avg(speed) AS mean_speed
FROM p GROUP BY ALL
