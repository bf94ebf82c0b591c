-- Per device and hour: vehicle ticks and how many have each other feed at the same time.
WITH v AS (SELECT DISTINCT device_id, timestamp FROM vehicle_readings
           WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT DISTINCT device_id, timestamp FROM gps_readings),
t AS (SELECT DISTINCT device_id, timestamp FROM camera_sightings),
w AS (SELECT DISTINCT device_id, timestamp FROM weather_readings),
e AS (SELECT DISTINCT device_id, timestamp FROM incident_reports)
SELECT v.device_id, to_timestamp((epoch_us(v.timestamp) // 3600000000) * 3600) AS hour_start, count(*) AS vehicle_ticks,
       count(g.device_id) AS gps_matched, count(t.device_id) AS traffic_matched,
       count(w.device_id) AS weather_matched, count(e.device_id) AS emergency_matched
FROM v
LEFT JOIN g ON g.device_id = v.device_id AND g.timestamp = v.timestamp
LEFT JOIN t ON t.device_id = v.device_id AND t.timestamp = v.timestamp
LEFT JOIN w ON w.device_id = v.device_id AND w.timestamp = v.timestamp
LEFT JOIN e ON e.device_id = v.device_id AND e.timestamp = v.timestamp
GROUP BY ALL
