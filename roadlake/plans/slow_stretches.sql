-- Per vehicle, maximal runs (at least 3 readings) of consecutive readings with speed below 40 (normal driving reports 40 to 90).
WITH r AS (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
q AS (SELECT *, row_number() OVER w AS nr, lag(timestamp) OVER w AS prev_ts, lag(speed) OVER w AS prev_speed
      FROM r WINDOW w AS (PARTITION BY device_id ORDER BY timestamp, id NULLS FIRST, speed NULLS FIRST)),
f AS (SELECT *, coalesce(speed < 40, false) AS slow,
             CASE WHEN coalesce(speed < 40, false)
                   AND (prev_ts IS NULL OR NOT coalesce(prev_speed < 40, false)
                        OR epoch_us(timestamp) - epoch_us(prev_ts) > 300000000)
                  THEN nr END AS run_start
      FROM q),
g AS (SELECT *, max(run_start) OVER (PARTITION BY device_id ORDER BY timestamp, id NULLS FIRST, speed NULLS FIRST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM f)
SELECT device_id, min(timestamp) AS stretch_start, max(timestamp) AS stretch_end, count(*) AS readings,
       avg(speed) AS mean_speed, min(speed) AS min_speed
FROM g WHERE slow GROUP BY device_id, run HAVING count(*) >= 3
