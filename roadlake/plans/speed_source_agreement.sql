-- Vehicle against gps speed at the same tick, per device.
WITH v AS (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL), g AS (SELECT DISTINCT * FROM gps_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT v.device_id, count(*) AS pairs, avg(abs(v.speed - g.speed)) AS mean_abs_diff,
       max(abs(v.speed - g.speed)) AS max_abs_diff
FROM v JOIN g ON g.device_id = v.device_id AND g.timestamp = v.timestamp
WHERE v.speed IS NOT NULL AND g.speed IS NOT NULL
GROUP BY v.device_id
