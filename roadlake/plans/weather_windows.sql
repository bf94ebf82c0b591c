-- Weather per 5-minute window and condition as landed.
WITH w AS (SELECT DISTINCT * FROM weather_readings WHERE timestamp IS NOT NULL)
SELECT to_timestamp((epoch_us(timestamp) // 300000000) * 300) AS window_start,
       to_timestamp((epoch_us(timestamp) // 300000000) * 300) + INTERVAL 5 MINUTE AS window_end,
       weatherCondition, count(*) AS readings, avg(temperature) AS mean_temperature,
       avg(humidity) AS mean_humidity, avg(precipitation) AS mean_precipitation,
       max(windSpeed) AS max_wind_speed, max(airQualityIndex) AS max_air_quality
FROM w GROUP BY ALL
