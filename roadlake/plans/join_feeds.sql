-- Ticks present in all five feeds, one row per combination of matching rows.
WITH v AS (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT DISTINCT * FROM gps_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
t AS (SELECT DISTINCT * FROM camera_sightings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
w AS (SELECT DISTINCT * FROM weather_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
e AS (SELECT DISTINCT * FROM incident_reports WHERE device_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT v.device_id, v.timestamp, v.id AS vehicle_id, g.id AS gps_id, t.id AS traffic_id,
       w.id AS weather_id, e.id AS emergency_id, v.location, v.speed, g.speed AS gps_speed,
       v.direction AS vehicle_direction, g.direction AS gps_direction, v.make, v.model, v.year,
       v.fuelType, g.vehicleType, t.camera_id, t.snapshot, w.location AS weather_location,
       w.temperature, w.humidity, w.windSpeed, w.precipitation, w.airQualityIndex,
       w.weatherCondition, e.incidentId, e.type, e.status, e.location AS emergency_location,
       e.description
FROM v
JOIN g ON g.device_id = v.device_id AND g.timestamp = v.timestamp
JOIN t ON t.device_id = v.device_id AND t.timestamp = v.timestamp
JOIN w ON w.device_id = v.device_id AND w.timestamp = v.timestamp
JOIN e ON e.device_id = v.device_id AND e.timestamp = v.timestamp
