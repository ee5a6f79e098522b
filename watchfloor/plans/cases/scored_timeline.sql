-- The events of each investigated host with their relevance.
-- uses: investigation_triggers, identity_chains, last_day_timeline
SELECT
    investigation_id, event_id, event_time, hostname, user_name, event_category, action, detail, source_ip,
    CASE
        WHEN trigger_user IS NULL THEN 50
        WHEN event_category = 'authentication' AND source_ip = trigger_ip THEN 100
        WHEN action = 'escalation' AND hops IS NOT NULL THEN 95
        WHEN event_category IN ('process_execution', 'account_change') AND hops IS NOT NULL THEN 90
        WHEN event_category = 'authentication' AND hops = 0 THEN 80
        WHEN event_category = 'system_event' AND hops = 0 THEN 70
        WHEN event_category = 'system_event' AND hops IS NOT NULL THEN 50
        WHEN lower(program) IN ('cron', 'logrotate', 'systemd', 'systemd-logind', 'dhclient', 'networkd', 'resolved')
            THEN 10
        WHEN user_name IS NOT NULL AND hops IS NULL THEN 20
        ELSE 15
    END AS relevance_score,
    identity_chain_id
FROM investigation_triggers
JOIN last_day_timeline USING (hostname)
LEFT JOIN identity_chains USING (investigation_id, user_name)
