-- What each identity did per day.
-- uses: aws_audit_ingest, azure_activity_ingest, gcp_audit_ingest
WITH calls AS (
    SELECT 'AWS' AS provider, * FROM aws_audit_ingest
    UNION ALL BY NAME SELECT 'Azure' AS provider, * FROM azure_activity_ingest
    UNION ALL BY NAME SELECT 'GCP' AS provider, * FROM gcp_audit_ingest
)
SELECT
    provider, account_id, actor_name,
    timezone('UTC', event_time)::date AS event_date,
    count(*) AS event_count,
    count(*) FILTER (class_uid = 3002) AS authentications,
    count(*) FILTER (class_uid = 3001) AS account_changes,
    count(*) FILTER (class_uid = 6003) AS api_calls,
    count(*) FILTER (status = 'Failure') AS failures,
    count(DISTINCT operation) AS operation_count
FROM calls
GROUP BY ALL
