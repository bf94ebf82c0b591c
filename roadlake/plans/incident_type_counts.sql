-- Daily incident reports by type and status.
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, type, status, count(*) AS reports,
       count(DISTINCT incidentId) AS incidents
FROM (SELECT DISTINCT * FROM incident_reports) WHERE timestamp IS NOT NULL GROUP BY ALL
