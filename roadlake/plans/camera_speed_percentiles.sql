-- Exact p50 and p90 (value at rank ceil(q * n)) of vehicle speed per camera.
WITH t AS (SELECT DISTINCT * FROM camera_sightings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND camera_id IS NOT NULL),
v AS (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
s AS (SELECT t.camera_id, t.timestamp, v.speed FROM t JOIN v
      ON v.device_id = t.device_id AND v.timestamp = t.timestamp),
r AS (SELECT camera_id, speed,
             row_number() OVER (PARTITION BY camera_id ORDER BY speed) AS rk,
             count(speed) OVER (PARTITION BY camera_id) AS n
      FROM s WHERE speed IS NOT NULL)
SELECT s.camera_id, count(*) AS sightings,
       (SELECT min(speed) FROM r WHERE r.camera_id = s.camera_id AND rk = ceil(0.5 * n)) AS p50,
       (SELECT min(speed) FROM r WHERE r.camera_id = s.camera_id AND rk = ceil(0.9 * n)) AS p90
FROM s GROUP BY s.camera_id
