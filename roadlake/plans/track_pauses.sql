-- Each silence of more than 5 minutes between a vehicle's consecutive readings, with where it stood.
WITH r AS (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
q AS (SELECT device_id, timestamp, lag(timestamp) OVER w AS prev_ts, lag(location) OVER w AS prev_location
      FROM r WINDOW w AS (PARTITION BY device_id
                          ORDER BY timestamp, id NULLS FIRST, location NULLS FIRST, speed NULLS FIRST))
SELECT device_id, prev_ts AS pause_start, timestamp AS pause_end,
       (epoch_us(timestamp) - epoch_us(prev_ts)) / 1000000.0 AS pause_seconds,
       CASE WHEN json_valid(prev_location) AND json_type(CASE WHEN json_valid(prev_location) THEN prev_location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(prev_location) THEN prev_location END) = 2 AND json_type(CASE WHEN json_valid(prev_location) THEN prev_location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(prev_location) THEN prev_location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(prev_location) THEN prev_location END, '$[0]') AS DOUBLE) END AS lat, CASE WHEN json_valid(prev_location) AND json_type(CASE WHEN json_valid(prev_location) THEN prev_location END) = 'ARRAY' AND json_array_length(CASE WHEN json_valid(prev_location) THEN prev_location END) = 2 AND json_type(CASE WHEN json_valid(prev_location) THEN prev_location END, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(CASE WHEN json_valid(prev_location) THEN prev_location END, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(CASE WHEN json_valid(prev_location) THEN prev_location END, '$[1]') AS DOUBLE) END AS lon
FROM q WHERE epoch_us(timestamp) - epoch_us(prev_ts) > 300000000
