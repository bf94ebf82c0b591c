-- Daily readings, first/last seen, mean speed and distance per device.
WITH r AS (SELECT *, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
                  CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[1]') AS DOUBLE) END AS lon
           FROM (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL)),
a AS (SELECT device_id, day, count(*) AS readings, min(timestamp) AS first_seen,
             max(timestamp) AS last_seen, avg(speed) AS mean_speed FROM r GROUP BY ALL),
q AS (SELECT device_id, day, lat, lon,
             lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
      FROM r WHERE lat IS NOT NULL
      WINDOW w AS (PARTITION BY device_id, day ORDER BY timestamp, id NULLS FIRST, lat, lon)),
d AS (SELECT device_id, day, sum(coalesce(2 * 6371.0088 * asin(sqrt(pow(sin(radians(lat - prev_lat) / 2), 2) + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2))), 0.0)) AS distance_km
      FROM q GROUP BY ALL)
SELECT a.device_id, a.day, readings, first_seen, last_seen, mean_speed,
       coalesce(d.distance_km, 0.0) AS distance_km
FROM a LEFT JOIN d ON d.device_id = a.device_id AND d.day = a.day
