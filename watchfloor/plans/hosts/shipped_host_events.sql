-- The host events as shipping leaves them.
-- uses: scrubbed_host_events
SELECT
    hostname, event_epoch, landed_at, source_name, cloud, user_name, audit_type, win_event_type,
    if(event.source_type = 'bash_history', masked, cleaned) AS raw_text,
    CASE
        WHEN event.source_type <> '' THEN event.source_type
        WHEN source_name IN ('Security', 'System', 'Application') THEN 'windows_' || lower(source_name)
        ELSE 'unknown'
    END AS source_type
FROM scrubbed_host_events AS event
WHERE cloud IN ('aws', 'azure', 'gcp')
