-- The files that hold a text which is no JSON object.
WITH texts AS (
    SELECT 'aws_audit' AS log_name, source_file, landed_at, body AS text FROM aws_audit_files
    UNION ALL SELECT 'azure_activity', source_file, landed_at, body FROM azure_activity_files
    UNION ALL SELECT 'gcp_audit', source_file, landed_at, line FROM gcp_audit_lines
    UNION ALL SELECT 'gcp_assets', source_file, landed_at, line FROM gcp_asset_lines
    UNION ALL SELECT cloud || '_findings', source_file, landed_at, line FROM finding_lines
        WHERE cloud = 'gcp' OR cloud = 'aws' AND ends_with(source_file, '.jsonl.gz')
)
SELECT log_name, source_file, count(*) AS unreadable_count, max(landed_at) AS last_landed_at
FROM texts
WHERE json_type(try_cast(text AS json)) IS DISTINCT FROM 'OBJECT'
GROUP BY log_name, source_file
