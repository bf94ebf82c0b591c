-- Reports of one type within 1 km and 10 minutes of each other, joined step by step into incidents.
WITH RECURSIVE r AS (
  SELECT *, row_number() OVER () AS n, CAST(json_extract(location, '$[0]') AS DOUBLE) AS lat, CAST(json_extract(location, '$[1]') AS DOUBLE) AS lon
  FROM (SELECT DISTINCT * FROM incident_reports WHERE timestamp IS NOT NULL AND type <> 'None' AND json_valid(location))
  WHERE json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE')
    AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE')),
links AS MATERIALIZED (
  SELECT a.n AS a, b.n AS b FROM r a JOIN r b ON a.type = b.type AND abs(epoch_us(a.timestamp) - epoch_us(b.timestamp)) <= 600000000
  WHERE 2 * 6371.0088 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))) <= 1),
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
named AS (SELECT a AS n, min(b) AS incident FROM reached GROUP BY a)
SELECT min(id) AS incident_id, type, min(timestamp) AS first_reported, max(timestamp) AS last_reported, count(*) AS reports,
       count(DISTINCT device_id) AS devices, avg(lat) AS lat, avg(lon) AS lon,
       coalesce(bool_or(status = 'Active') FILTER (timestamp = last), false) AS active
FROM (SELECT r.*, incident, max(timestamp) OVER (PARTITION BY incident) AS last FROM r JOIN named USING (n))
GROUP BY incident, type
