-- The Windows Security channel without noise and boilerplate.
-- uses: scrubbed_host_events
SELECT hostname, event_time, event_code, cleaned AS message
FROM scrubbed_host_events
WHERE source_name = 'Security'
