-- Landed sightings; a missing camera is the least one that messages of the same id name.
WITH found AS (SELECT id, min(camera_id) AS camera FROM (
WITH m AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'
                 THEN v END AS o
  FROM (SELECT *, decode(value) AS v FROM feed_messages)),
t AS (SELECT partition, "offset", o FROM m WHERE topic = 'traffic_data'),
k AS (SELECT partition, "offset", min(key) AS self_key
      FROM (SELECT partition, "offset", o, unnest(json_keys(o)) AS key FROM t WHERE o IS NOT NULL)
      WHERE key NOT IN ('id', 'device_id', 'timestamp', 'snapshot')
        AND json_type(o, '$."' || key || '"') = 'VARCHAR'
        AND json_extract_string(o, '$."' || key || '"') = key
      GROUP BY ALL)
SELECT t.partition, t."offset", CASE WHEN json_type(t.o, '$.id') <> 'NULL' THEN json_extract_string(t.o, '$.id') END AS id,
       CASE WHEN t.o IS NOT NULL THEN coalesce(
         CASE WHEN json_type(t.o, '$.camera_id') = 'VARCHAR' THEN json_extract_string(t.o, '$.camera_id') END,
         k.self_key) END AS camera_id
FROM t LEFT JOIN k ON k.partition = t.partition AND k."offset" = t."offset"
) WHERE id IS NOT NULL AND camera_id IS NOT NULL GROUP BY id)
SELECT s.id, s.device_id, coalesce(s.camera_id, f.camera) AS camera_id, s.timestamp, s.snapshot,
       s.camera_id IS NULL AND f.camera IS NOT NULL AS repaired
FROM camera_sightings s LEFT JOIN found f ON f.id = s.id
