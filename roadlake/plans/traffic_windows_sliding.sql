-- Sightings with vehicle speed per camera, 1-minute windows starting every 30 seconds.
WITH t AS (SELECT DISTINCT * FROM camera_sightings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND camera_id IS NOT NULL),
v AS (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
s AS (SELECT t.camera_id, t.timestamp, v.speed FROM t JOIN v
      ON v.device_id = t.device_id AND v.timestamp = t.timestamp)
SELECT camera_id, ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end,
       count(*) AS sightings, avg(speed) AS mean_speed, min(speed) AS min_speed,
       max(speed) AS max_speed
FROM (SELECT camera_id, speed, to_timestamp((epoch_us(timestamp) // 30000000) * 30) - INTERVAL (k * 30) SECOND AS ws
      FROM s, (VALUES (0), (1)) AS o(k))
GROUP BY ALL
