-- The size of each investigation and its active chain members.
-- uses: investigation_triggers, scored_timeline
SELECT
    investigation_id, trigger_ip, hostname, trigger_events,
    count(*) AS total_events,
    count(*) FILTER (event_category = 'authentication') AS authentications,
    count(*) FILTER (event_category = 'process_execution') AS process_executions,
    count(*) FILTER (event_category = 'account_change') AS account_changes,
    count(*) FILTER (event_category = 'system_event') AS system_events,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    list_sort(list_distinct(list(if(identity_chain_id IS NULL, NULL, user_name)))) AS chain_members
FROM investigation_triggers JOIN scored_timeline USING (investigation_id, hostname)
GROUP BY ALL
