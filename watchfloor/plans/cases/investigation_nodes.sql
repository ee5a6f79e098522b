-- All nodes of each investigation's graph.
-- uses: investigation_triggers, scored_timeline
WITH scored AS (
    SELECT * REPLACE (coalesce(user_name, 'unknown') AS user_name, coalesce(detail, '') AS detail),
        identity_chain_id IS NOT NULL AS by_member
    FROM scored_timeline
)
SELECT investigation_id, 'ip:' || trigger_ip AS node_id, 'malicious_ip' AS node_type, trigger_ip AS label,
    30 AS node_size, NULL::integer AS relevance, false AS in_chain
FROM investigation_triggers
UNION ALL
SELECT investigation_id, 'host:' || hostname, 'host', hostname, 25, NULL, false
FROM investigation_triggers
UNION ALL
SELECT investigation_id, 'user:' || user_name, 'user', user_name,
    least(40, 15 + count(*))::integer, max(relevance_score), bool_or(by_member)
FROM scored
GROUP BY investigation_id, user_name
UNION ALL
SELECT investigation_id, 'proc:' || event_id, 'process', if(len(detail) > 40, left(detail, 40) || '...', detail),
    greatest(8, least(20, relevance_score // 5)), relevance_score, by_member
FROM scored
WHERE event_category = 'process_execution'
UNION ALL
SELECT investigation_id, 'acct:' || detail, 'account_change',
    first(action ORDER BY event_time, event_id) || ': ' || detail, 15, max(relevance_score), bool_or(by_member)
FROM scored
WHERE event_category = 'account_change'
GROUP BY investigation_id, detail
UNION ALL
SELECT investigation_id, 'sys:' || event_id, 'system_event', if(detail = '', 'system', left(detail, 30)),
    8, relevance_score, by_member
FROM scored
WHERE event_category = 'system_event'
