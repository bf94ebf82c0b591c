-- Versions of each device's description, gaps filled from the nearest earlier, else later, value.
WITH r AS (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
f AS (SELECT device_id, timestamp, row_number() OVER upto AS n,
         coalesce(last_value(make IGNORE NULLS) OVER upto, first_value(make IGNORE NULLS) OVER whole) AS make,
         coalesce(last_value(model IGNORE NULLS) OVER upto, first_value(model IGNORE NULLS) OVER whole) AS model,
         coalesce(last_value(year IGNORE NULLS) OVER upto, first_value(year IGNORE NULLS) OVER whole) AS year,
         coalesce(last_value(fuelType IGNORE NULLS) OVER upto, first_value(fuelType IGNORE NULLS) OVER whole) AS fuelType
      FROM r
      WINDOW upto AS (PARTITION BY device_id ORDER BY timestamp, id NULLS FIRST, make NULLS FIRST,
                     model NULLS FIRST, year NULLS FIRST, fuelType NULLS FIRST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             whole AS (PARTITION BY device_id ORDER BY timestamp, id NULLS FIRST, make NULLS FIRST,
                     model NULLS FIRST, year NULLS FIRST, fuelType NULLS FIRST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
c AS (SELECT *, CASE WHEN n > 1 AND make IS NOT DISTINCT FROM lag(make) OVER w
                      AND model IS NOT DISTINCT FROM lag(model) OVER w
                      AND year IS NOT DISTINCT FROM lag(year) OVER w
                      AND fuelType IS NOT DISTINCT FROM lag(fuelType) OVER w THEN 0 ELSE 1 END AS changed
      FROM f WINDOW w AS (PARTITION BY device_id ORDER BY n)),
v AS (SELECT *, sum(changed) OVER (PARTITION BY device_id ORDER BY n) AS version FROM c),
g AS (SELECT device_id, version, make, model, year, fuelType, min(timestamp) AS valid_from,
             count(*) AS readings
      FROM v GROUP BY ALL)
SELECT device_id, CAST(version AS BIGINT) AS version, make, model, year, fuelType, valid_from,
       lead(valid_from) OVER (PARTITION BY device_id ORDER BY version) AS valid_to, readings
FROM g
