-- The current version of every finding.
-- uses: aws_finding_ingest, gcp_finding_ingest
WITH versions AS (
    SELECT 'AWS' AS provider, false AS is_closed, * FROM aws_finding_ingest
    UNION ALL BY NAME SELECT 'GCP' AS provider, activity_id = 3 AS is_closed, * FROM gcp_finding_ingest
)
SELECT
    provider, finding_uid, account_id, event_time, severity_id, severity, title, resource_type, is_closed,
    count(*) OVER finding AS export_count,
    max(severity_id) OVER finding AS peak_severity_id
FROM versions
WHERE finding_uid IS NOT NULL
WINDOW finding AS (PARTITION BY provider, finding_uid)
QUALIFY row_number() OVER (finding ORDER BY event_time DESC NULLS LAST, line_id DESC) = 1
