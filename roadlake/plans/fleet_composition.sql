-- Distinct devices and readings per make, model, year and fuel type.
SELECT make, model, year, fuelType, count(DISTINCT device_id) AS devices, count(*) AS readings
FROM (SELECT DISTINCT * FROM vehicle_readings WHERE device_id IS NOT NULL) GROUP BY ALL
