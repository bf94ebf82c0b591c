-- Per trip, the first arrival at the destination and the seconds it took.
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
       FROM f)
SELECT device_id, trip_start, max(timestamp) AS trip_end,
       min(CASE WHEN lat >= 21.1702 AND lon <= 72.8311 THEN timestamp END) AS arrived_at,
       (epoch_us(min(CASE WHEN lat >= 21.1702 AND lon <= 72.8311 THEN timestamp END)) - epoch_us(trip_start)) / 1000000.0
         AS travel_seconds
FROM tr GROUP BY device_id, trip_start
