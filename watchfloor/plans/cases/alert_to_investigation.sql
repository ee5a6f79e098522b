-- The scored timelines that the addresses behind the alerts open.
-- uses: alerted_addresses
SELECT
    investigation_id, event_id, trigger_ip, hostname, trigger_time, trigger_user, alert_count,
    confidence_score, event_time, user_name, event_category, action, relevance_score, identity_chain_id
FROM {scored_investigations with trigger_addresses = alerted_addresses}
JOIN alerted_addresses ON address = trigger_ip
