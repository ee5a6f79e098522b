-- Alerts by severity, source, match type and direction.
-- uses: network_alerts
WITH placed AS (
    SELECT
        flow_count,
        unnest(['severity', 'source', 'match_type', 'direction']) AS dimension,
        unnest([
            severity,
            concat_ws('|', detection_source, threat_category, confidence_score),
            match_type,
            concat_ws('|', flow_direction, matched_direction)]) AS group_value
    FROM network_alerts
)
SELECT dimension, group_value, count(*) AS alert_count, sum(flow_count)::bigint AS total_flows
FROM placed
GROUP BY ALL
