-- The flows of alerted instances within an hour of their alerts.
-- uses: network_alerts, flows_unified, flow_indicator_matches
WITH around AS (
    SELECT provider, source_id, seq, count(*) AS alert_count
    FROM flows_unified AS flow
    JOIN network_alerts AS alert ON flow.instance_uid = alert.instance_uid
        AND event_time BETWEEN first_seen_at - INTERVAL 1 HOUR AND last_seen_at + INTERVAL 1 HOUR
    GROUP BY ALL
), hits AS (
    SELECT DISTINCT provider, source_id, seq, true AS is_hit FROM flow_indicator_matches
)
SELECT
    provider, source_id, seq, instance_uid, event_time, src_ip, src_port, dst_ip, dst_port,
    flow_direction, action, packets, bytes, alert_count, is_hit IS TRUE AS is_match
FROM flows_unified
JOIN around USING (provider, source_id, seq)
LEFT JOIN hits USING (provider, source_id, seq)
