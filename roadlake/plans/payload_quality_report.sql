-- Per topic: messages and how many are empty, unreadable, mistyped or lack an id or event time.
WITH c AS (
  SELECT topic, partition, "offset", v AS raw_value,
         value IS NULL OR octet_length(value) = 0 AS empty,
         NOT (value IS NULL OR octet_length(value) = 0) AND o IS NULL AS unreadable,
         o IS NOT NULL AND ((topic = 'vehical_data' AND (coalesce(json_type(o, '$.timestamp') <> 'NULL' AND (json_type(o, '$.timestamp') <> 'VARCHAR' OR CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END IS NULL), false) OR coalesce(json_type(o, '$.speed') NOT IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(o, '$.speed') <> 'NULL', false) OR coalesce((json_type(o, '$.year') NOT IN ('BIGINT','UBIGINT','HUGEINT') AND json_type(o, '$.year') <> 'NULL' OR json_type(o, '$.year') IN ('BIGINT','UBIGINT','HUGEINT') AND try_cast(json_extract(o, '$.year') AS INTEGER) IS NULL), false))) OR (topic = 'gps_data' AND (coalesce(json_type(o, '$.timestamp') <> 'NULL' AND (json_type(o, '$.timestamp') <> 'VARCHAR' OR CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END IS NULL), false) OR coalesce(json_type(o, '$.speed') NOT IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(o, '$.speed') <> 'NULL', false))) OR (topic = 'traffic_data' AND (coalesce(json_type(o, '$.timestamp') <> 'NULL' AND (json_type(o, '$.timestamp') <> 'VARCHAR' OR CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END IS NULL), false))) OR (topic = 'weather_data' AND (coalesce(json_type(o, '$.timestamp') <> 'NULL' AND (json_type(o, '$.timestamp') <> 'VARCHAR' OR CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END IS NULL), false) OR coalesce(json_type(o, '$.temperature') NOT IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(o, '$.temperature') <> 'NULL', false) OR coalesce((json_type(o, '$.humidity') NOT IN ('BIGINT','UBIGINT','HUGEINT') AND json_type(o, '$.humidity') <> 'NULL' OR json_type(o, '$.humidity') IN ('BIGINT','UBIGINT','HUGEINT') AND try_cast(json_extract(o, '$.humidity') AS INTEGER) IS NULL), false) OR coalesce(json_type(o, '$.windSpeed') NOT IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(o, '$.windSpeed') <> 'NULL', false) OR coalesce(json_type(o, '$.precipitation') NOT IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(o, '$.precipitation') <> 'NULL', false) OR coalesce(json_type(o, '$.airQualityIndex') NOT IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND json_type(o, '$.airQualityIndex') <> 'NULL', false))) OR (topic = 'emergency_data' AND (coalesce(json_type(o, '$.timestamp') <> 'NULL' AND (json_type(o, '$.timestamp') <> 'VARCHAR' OR CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END IS NULL), false)))) AS mistyped,
         o IS NOT NULL AND (json_type(o, '$.id') IS NULL OR json_type(o, '$.id') = 'NULL') AS missing_id,
         o IS NOT NULL AND (json_type(o, '$.timestamp') IS DISTINCT FROM 'VARCHAR' OR CASE WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ) ELSE try_cast(json_extract_string(o, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC' END IS NULL) AS missing_time
  FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' THEN v END AS o FROM (SELECT *, decode(value) AS v FROM feed_messages)))
SELECT topic, count(*) AS messages, count(CASE WHEN empty THEN 1 END) AS empty_values,
       count(CASE WHEN unreadable THEN 1 END) AS unreadable, count(CASE WHEN mistyped THEN 1 END) AS mistyped,
       count(CASE WHEN missing_id THEN 1 END) AS missing_id, count(CASE WHEN missing_time THEN 1 END) AS missing_time
FROM c GROUP BY topic
