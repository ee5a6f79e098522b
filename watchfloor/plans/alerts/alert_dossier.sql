-- Each alert with all that triage looks up.
-- uses: network_alerts, alert_status_updates, alert_escalation, alert_triage_context, alert_hourly_traffic
-- uses: flows_unified
SELECT
    alert_id, alert.severity, title, decided.status, alert.instance_uid, observable_value, flow_count,
    first_seen_at, last_seen_at, is_ongoing, escalate, reasons, ioc_expires_at, listing_feeds, name_tag,
    instance_state, security_group_ids,
    (SELECT coalesce(list(
            struct_pack(hour_start, flow_count, bytes, packets, action) ORDER BY hour_start DESC), [])
        FROM alert_hourly_traffic
        WHERE instance_uid = alert.instance_uid AND observable_value = alert.observable_value) AS hourly_traffic,
    of_instance.*, of_indicator.*, around.*
FROM network_alerts AS alert
JOIN alert_status_updates AS decided USING (alert_id)
JOIN alert_escalation USING (alert_id)
JOIN alert_triage_context USING (alert_id),
LATERAL (
    SELECT count(*) AS instance_alerts,
           first(other.alert_id ORDER BY other.last_seen_at DESC, other.alert_id) AS latest_instance_alert
    FROM network_alerts AS other
    WHERE other.instance_uid = alert.instance_uid AND other.alert_id <> alert.alert_id) AS of_instance,
LATERAL (
    SELECT count(*) AS indicator_alerts,
           first(other.alert_id ORDER BY other.last_seen_at DESC, other.alert_id) AS latest_indicator_alert
    FROM network_alerts AS other
    WHERE other.observable_value = alert.observable_value AND other.alert_id <> alert.alert_id) AS of_indicator,
LATERAL (
    SELECT count(*) AS context_flows, sum(bytes)::bigint AS context_bytes
    FROM flows_unified AS flow
    WHERE flow.instance_uid = alert.instance_uid
        AND event_time BETWEEN alert.first_seen_at - INTERVAL 1 HOUR AND alert.last_seen_at + INTERVAL 1 HOUR
) AS around
