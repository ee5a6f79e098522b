-- All edges of each investigation's graph.
-- uses: investigation_triggers, scored_timeline
WITH scored AS (
    SELECT *,
        'user:' || coalesce(user_name, 'unknown') AS user_node,
        (event_category = 'authentication' AND source_ip = trigger_ip) IS TRUE AS from_trigger
    FROM investigation_triggers JOIN scored_timeline USING (investigation_id, hostname)
), edges AS (
    SELECT *, 'ip:' || trigger_ip AS src_id, 'host:' || hostname AS dst_id, action AS label
    FROM scored WHERE from_trigger
    UNION ALL
    SELECT *, 'host:' || hostname, user_node, 'authenticated' FROM scored WHERE from_trigger
    UNION ALL
    SELECT *, user_node, user_node, 'escalated' FROM scored WHERE action = 'escalation' AND NOT from_trigger
    UNION ALL
    SELECT *, user_node, 'proc:' || event_id, 'executed' FROM scored WHERE event_category = 'process_execution'
    UNION ALL
    SELECT *, user_node, concat('acct:', detail), action FROM scored WHERE event_category = 'account_change'
    UNION ALL
    SELECT *, user_node, 'sys:' || event_id, NULL FROM scored WHERE event_category = 'system_event'
)
SELECT investigation_id, event_id, dst_id, src_id, label, event_time
FROM edges
