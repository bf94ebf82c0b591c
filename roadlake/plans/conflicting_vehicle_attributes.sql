-- Device ids reporting more than one (make, model, year, fuelType).
SELECT device_id, count(DISTINCT (make, model, year, fuelType)) AS variants, count(*) AS readings
FROM vehicle_readings
WHERE device_id IS NOT NULL
  AND (make IS NOT NULL OR model IS NOT NULL OR year IS NOT NULL OR fuelType IS NOT NULL)
GROUP BY device_id HAVING count(DISTINCT (make, model, year, fuelType)) >= 2
