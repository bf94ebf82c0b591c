-- Content-derived UUID-shaped ids: md5 of 'vehicle|device_id|UTC time', cut 8-4-4-4-12.
WITH h AS (
  SELECT id, device_id, timestamp,
         md5(concat_ws('|', 'vehicle', device_id,
                       strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'))) AS x
  FROM vehicle_readings)
SELECT id, device_id, timestamp,
       substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4) || '-' ||
       substr(x, 17, 4) || '-' || substr(x, 21, 12) AS new_id
FROM h
