-- Location text unpacked into lat/lon and packed back as compact JSON.
WITH p AS (SELECT id, location, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[1]') AS DOUBLE) END AS lon FROM vehicle_readings)
SELECT id, location, lat, lon,
       CASE WHEN lat IS NOT NULL THEN '[' || CAST(lat AS VARCHAR) || ',' || CAST(lon AS VARCHAR) || ']' END AS packed
FROM p
