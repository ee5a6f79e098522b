-- The stored timeline after both addresses were investigated; the second one's rows win.
-- uses: investigation_triggers, scored_timeline
SELECT
    event_id, event_time, hostname, user_name, event_category, action, detail, relevance_score,
    identity_chain_id, investigation_id, trigger_ip, trigger_time, trigger_user
FROM investigation_triggers JOIN scored_timeline USING (investigation_id, hostname)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY trigger_ip = '198.51.100.23' DESC) = 1
