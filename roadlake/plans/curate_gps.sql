-- gps_readings curated: complete rows, one per id (greatest timestamp), dated by UTC day.
WITH r AS (SELECT * FROM (SELECT * FROM gps_readings) WHERE id IS NOT NULL AND timestamp IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, device_id DESC NULLS LAST, speed DESC NULLS LAST, direction DESC NULLS LAST, vehicleType DESC NULLS LAST) AS rn FROM r)
SELECT id, device_id, timestamp, speed, direction, vehicleType, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS date FROM p WHERE rn = 1
