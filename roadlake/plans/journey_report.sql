-- Trips with what the other feeds saw of the same device between start and end.
WITH p AS (
  SELECT * FROM (SELECT *, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[1]') AS DOUBLE) END AS lon FROM (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL))
  WHERE lat IS NOT NULL),
q AS (SELECT *, lag(timestamp) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat,
             lag(lon) OVER w AS prev_lon
      FROM p WINDOW w AS (PARTITION BY device_id ORDER BY timestamp, id NULLS FIRST, lat, lon)),
f AS (SELECT *, CASE WHEN prev_ts IS NULL OR epoch_us(timestamp) - epoch_us(prev_ts) > 300000000
                     THEN 1 ELSE 0 END AS is_start FROM q),
tr AS (SELECT *, max(CASE WHEN is_start = 1 THEN timestamp END)
                   OVER (PARTITION BY device_id ORDER BY timestamp, id NULLS FIRST, lat, lon
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_start,
              CASE WHEN is_start = 1 THEN 0.0 ELSE 2 * 6371.0088 * asin(sqrt(pow(sin(radians(lat - prev_lat) / 2), 2) + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2))) END AS seg
       FROM f),
t AS (SELECT device_id, trip_start, max(timestamp) AS trip_end,
             min(CASE WHEN lat >= 21.1702 AND lon <= 72.8311 THEN timestamp END) AS arrived_at,
             count(*) AS points, sum(seg) AS distance_km, avg(speed) AS mean_speed
      FROM tr GROUP BY device_id, trip_start),
g AS (SELECT t.device_id, trip_start, avg(speed) AS mean_gps_speed
      FROM t JOIN (SELECT DISTINCT * FROM gps_readings) x
        ON x.device_id = t.device_id AND x.timestamp BETWEEN trip_start AND trip_end GROUP BY ALL),
c AS (SELECT t.device_id, trip_start, count(DISTINCT camera_id) AS cameras
      FROM t JOIN camera_sightings x
        ON x.device_id = t.device_id AND x.timestamp BETWEEN trip_start AND trip_end GROUP BY ALL),
w AS (SELECT t.device_id, trip_start, avg(temperature) AS mean_temperature,
             max(airQualityIndex) AS max_air_quality_index
      FROM t JOIN (SELECT DISTINCT * FROM weather_readings) x
        ON x.device_id = t.device_id AND x.timestamp BETWEEN trip_start AND trip_end GROUP BY ALL),
e AS (SELECT t.device_id, trip_start, count(*) AS incidents
      FROM t JOIN (SELECT DISTINCT * FROM incident_reports WHERE status = 'Active' AND type <> 'None') x
        ON x.device_id = t.device_id AND x.timestamp BETWEEN trip_start AND trip_end GROUP BY ALL)
SELECT device_id, trip_start, trip_end, arrived_at, points, distance_km, mean_speed, mean_gps_speed,
       coalesce(cameras, 0) AS cameras, mean_temperature, max_air_quality_index,
       coalesce(incidents, 0) AS incidents
FROM t LEFT JOIN g USING (device_id, trip_start) LEFT JOIN c USING (device_id, trip_start)
       LEFT JOIN w USING (device_id, trip_start) LEFT JOIN e USING (device_id, trip_start)
