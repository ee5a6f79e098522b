-- Event and user counts of all known hosts.
-- uses: known_hosts, host_investigation
SELECT
    hostname,
    count(event_category) AS total_events,
    count(DISTINCT user_name) AS user_count,
    count(*) FILTER (event_category = 'authentication') AS authentications,
    count(*) FILTER (event_category = 'process_execution') AS commands,
    count(*) FILTER (event_category = 'account_change') AS account_changes,
    count(*) FILTER (event_category = 'system_event') AS system_events,
    count(*) FILTER (event_category = 'network_connection') AS network_connections,
    max(event_time) AS last_time
FROM known_hosts LEFT JOIN host_investigation USING (hostname)
GROUP BY hostname
