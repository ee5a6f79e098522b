-- The undecided alerts with a flow in the last 24 hours.
-- uses: network_alerts, alert_status_updates, all_flow_matches
SELECT
    severity, detection_source, threat_category,
    count(*) AS alert_count,
    sum(flow_count)::bigint AS total_flows
FROM network_alerts
WHERE alert_id IN (SELECT alert_id FROM alert_status_updates WHERE status = 'Active')
    AND alert_id IN (
        SELECT alert_id FROM all_flow_matches
        WHERE version = 2 AND landed_at BETWEEN clock - INTERVAL 24 HOUR AND clock)
GROUP BY ALL
