-- Camera-minutes with mean speed below 60 and at least 3 sightings.
WITH t AS (SELECT DISTINCT * FROM camera_sightings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND camera_id IS NOT NULL),
v AS (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
s AS (SELECT t.camera_id, t.timestamp, v.speed FROM t JOIN v
      ON v.device_id = t.device_id AND v.timestamp = t.timestamp),
tw AS (SELECT camera_id, to_timestamp((epoch_us(timestamp) // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us(timestamp) // 60000000) * 60) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS sightings, avg(speed) AS mean_speed, min(speed) AS min_speed,
       max(speed) AS max_speed
FROM s GROUP BY ALL)
SELECT * FROM tw WHERE mean_speed < 60 AND sightings >= 3
