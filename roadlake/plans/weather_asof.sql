-- Each vehicle row with the device's latest weather at or before it, within 5 minutes.
WITH v AS (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
w AS (SELECT DISTINCT * FROM weather_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
c AS (
  SELECT v.id, v.device_id, v.timestamp, v.speed, w.id AS weather_id, w.timestamp AS weather_time,
         w.temperature, w.humidity, w.windSpeed, w.precipitation, w.airQualityIndex,
         w.weatherCondition,
         row_number() OVER (PARTITION BY v.id, v.device_id, v.timestamp, v.location, v.speed,
                                         v.direction, v.make, v.model, v.year, v.fuelType
                            ORDER BY w.timestamp DESC NULLS LAST,
                                     w.id DESC NULLS LAST, w.device_id DESC NULLS LAST, w.location DESC NULLS LAST, w.temperature DESC NULLS LAST, w.humidity DESC NULLS LAST, w.windSpeed DESC NULLS LAST, w.precipitation DESC NULLS LAST, w.airQualityIndex DESC NULLS LAST, w.weatherCondition DESC NULLS LAST) AS rn
  FROM v LEFT JOIN w ON w.device_id = v.device_id AND w.timestamp <= v.timestamp
                    AND w.timestamp >= v.timestamp - INTERVAL 5 MINUTE)
SELECT id, device_id, timestamp, speed, weather_id, weather_time, temperature, humidity,
       windSpeed, precipitation, airQualityIndex, weatherCondition
FROM c WHERE rn = 1
