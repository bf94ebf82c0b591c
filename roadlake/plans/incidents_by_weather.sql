-- Active incidents per as-of weather condition at the reporting device, and type.
WITH e AS (SELECT DISTINCT * FROM incident_reports),
a AS (SELECT * FROM e WHERE status = 'Active' AND type IS NOT NULL AND type <> 'None'
        AND device_id IS NOT NULL AND timestamp IS NOT NULL),
w AS (SELECT DISTINCT * FROM weather_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
m AS (
  SELECT a.id, a.device_id, a.type, w.weatherCondition,
         row_number() OVER (PARTITION BY a.id, a.device_id, a.incidentId, a.timestamp, a.location,
                                         a.type, a.status, a.description
                            ORDER BY w.timestamp DESC NULLS LAST, w.id DESC NULLS LAST,
                                     w.device_id DESC NULLS LAST, w.location DESC NULLS LAST,
                                     w.temperature DESC NULLS LAST, w.humidity DESC NULLS LAST,
                                     w.windSpeed DESC NULLS LAST, w.precipitation DESC NULLS LAST,
                                     w.airQualityIndex DESC NULLS LAST,
                                     w.weatherCondition DESC NULLS LAST) AS rn
  FROM a LEFT JOIN w ON w.device_id = a.device_id AND w.timestamp <= a.timestamp
                    AND w.timestamp >= a.timestamp - INTERVAL 5 MINUTE)
SELECT weatherCondition, type, count(*) AS incidents, count(DISTINCT device_id) AS devices
FROM m WHERE rn = 1 GROUP BY ALL
