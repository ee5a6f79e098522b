-- The commands of the timeline, without the stamps of shell history.
-- uses: host_timeline
SELECT event_id, hostname, user_name, event_time, coalesce(detail, '') AS command_line
FROM host_timeline
WHERE event_category = 'process_execution' AND NOT regexp_full_match(coalesce(detail, ''), '#\s*\d+\s*')
