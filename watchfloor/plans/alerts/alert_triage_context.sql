-- Each alert with its indicator and its instance.
-- uses: network_alerts, indicator_refresh, instance_inventory
SELECT
    alert_id,
    severity,
    instance_uid,
    indicator.first_seen_at AS ioc_first_seen_at,
    indicator.expires_at AS ioc_expires_at,
    indicator.dest_port AS ioc_dest_port,
    (SELECT list(feed_name ORDER BY feed_name) FROM indicator_refresh WHERE ioc_value = observable_value)
        AS listing_feeds,
    instance_id IS NOT NULL AS in_inventory,
    name_tag, instance_type, instance_state, private_ip, security_group_ids,
    (flow_count > 10 AND alert.last_seen_at >= TIMESTAMPTZ '2026-03-31 23:00:00+00') IS TRUE AS is_ongoing
FROM network_alerts AS alert
JOIN indicator_refresh AS indicator ON ioc_id = observable_id
LEFT JOIN instance_inventory AS instance ON instance.account_id = alert.account_id AND instance_id = instance_uid
