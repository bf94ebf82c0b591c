-- Per trip and as-of weather condition, the number of trip points.
WITH p AS (
  SELECT * FROM (SELECT *, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(location) AND json_type(CASE WHEN json_valid(location) THEN location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(location) THEN location END) = 2 AND json_type(CASE WHEN json_valid(location) THEN location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(location) THEN location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(location) THEN location END, '$[1]') AS DOUBLE) END AS lon FROM (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL))
  WHERE lat IS NOT NULL),
q AS (SELECT *, lag(timestamp) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat,
             lag(lon) OVER w AS prev_lon
      FROM p WINDOW w AS (PARTITION BY device_id ORDER BY timestamp, id NULLS FIRST)),
f AS (SELECT *, CASE WHEN prev_ts IS NULL OR epoch_us(timestamp) - epoch_us(prev_ts) > 300000000
                     THEN 1 ELSE 0 END AS is_start FROM q),
tr AS (SELECT *, max(CASE WHEN is_start = 1 THEN timestamp END)
                   OVER (PARTITION BY device_id ORDER BY timestamp, id NULLS FIRST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_start,
              CASE WHEN is_start = 1 THEN 0.0 ELSE 2 * 6371.0088 * asin(sqrt(pow(sin(radians(lat - prev_lat) / 2), 2) + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2))) END AS seg
       FROM f),
w AS (SELECT DISTINCT * FROM weather_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
m AS (SELECT tr.device_id, tr.trip_start, tr.id, tr.timestamp, tr.lat, tr.lon,
             w.weatherCondition,
             row_number() OVER (PARTITION BY tr.id, tr.device_id, tr.timestamp, tr.location,
                                             tr.speed, tr.direction, tr.make, tr.model, tr.year,
                                             tr.fuelType
                                ORDER BY w.timestamp DESC NULLS LAST,
                                     w.id DESC NULLS LAST, w.device_id DESC NULLS LAST, w.location DESC NULLS LAST, w.temperature DESC NULLS LAST, w.humidity DESC NULLS LAST, w.windSpeed DESC NULLS LAST, w.precipitation DESC NULLS LAST, w.airQualityIndex DESC NULLS LAST, w.weatherCondition DESC NULLS LAST) AS rn
      FROM tr LEFT JOIN w ON w.device_id = tr.device_id AND w.timestamp <= tr.timestamp
                          AND w.timestamp >= tr.timestamp - INTERVAL 5 MINUTE)
SELECT device_id, trip_start, weatherCondition, count(*) AS points
FROM m WHERE rn = 1 GROUP BY ALL
