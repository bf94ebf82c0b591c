-- Times between the beginnings of a track's passages at one camera and at the next.
WITH RECURSIVE r AS (
  SELECT *, row_number() OVER () AS n, CAST(json_extract(location, '$[0]') AS DOUBLE) AS lat, CAST(json_extract(location, '$[1]') AS DOUBLE) AS lon
  FROM (SELECT DISTINCT * FROM vehicle_readings WHERE id IS NOT NULL AND device_id IS NOT NULL AND timestamp IS NOT NULL AND json_valid(location))
  WHERE json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE')
    AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE')),
links AS MATERIALIZED (
  SELECT a.n AS a, b.n AS b FROM r a JOIN r b ON a.device_id = b.device_id
  WHERE a.id = b.id OR (abs(epoch_us(a.timestamp) - epoch_us(b.timestamp)) <= 15000000
    AND 2 * 6371.0088 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))) <= 5)),
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
tracks AS (SELECT a.id, a.device_id, a.timestamp, a.lat, a.lon, min(b.id) AS track_id
           FROM reached JOIN r a ON a.n = reached.a JOIN r b ON b.n = reached.b GROUP BY a.n, a.id, a.device_id, a.timestamp, a.lat, a.lon),
s AS (SELECT DISTINCT t.device_id, track_id, t.timestamp, camera_id FROM tracks t JOIN camera_sightings c
      ON c.device_id = t.device_id AND c.timestamp = t.timestamp WHERE camera_id IS NOT NULL),
begins AS (SELECT * FROM (SELECT *, lag(camera_id) OVER (PARTITION BY device_id, track_id ORDER BY timestamp, camera_id) AS before FROM s)
           WHERE before IS DISTINCT FROM camera_id),
legs AS (SELECT camera_id AS from_camera, timestamp AS begin, lead(camera_id) OVER w AS to_camera, lead(timestamp) OVER w AS reached_at
         FROM begins WINDOW w AS (PARTITION BY device_id, track_id ORDER BY timestamp, camera_id))
SELECT from_camera, to_camera, to_timestamp((epoch_us(begin) // 3600000000) * 3600) AS hour_start, count(*) AS legs,
       median(epoch_us(reached_at) - epoch_us(begin)) / 1e6 AS median_seconds
FROM legs WHERE to_camera IS NOT NULL GROUP BY ALL
