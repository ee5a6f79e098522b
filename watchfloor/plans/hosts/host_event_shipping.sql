-- What the per-cloud folders hold.
-- uses: scrubbed_host_events
SELECT
    CASE cloud WHEN 'aws' THEN 's3' WHEN 'azure' THEN 'adls' WHEN 'gcp' THEN 'gcs' END AS destination,
    CASE
        WHEN event.source_type <> '' THEN event.source_type
        WHEN source_name IN ('Security', 'System', 'Application') THEN 'windows_' || lower(source_name)
        ELSE 'unknown'
    END AS source_type,
    timezone('UTC', event_time)::date AS dt,
    hostname,
    event_time,
    if(event.source_type = 'bash_history', masked, cleaned) AS message
FROM scrubbed_host_events AS event
WHERE cloud IN ('aws', 'azure', 'gcp')
