-- Whether each alert goes to incident response, and why.
-- uses: network_alerts
WITH counted AS (
    SELECT *,
        (SELECT count(DISTINCT observable_value) FROM network_alerts WHERE instance_uid = alert.instance_uid)
            AS indicators,
        (SELECT count(DISTINCT instance_uid) FROM network_alerts WHERE observable_value = alert.observable_value)
            AS instances
    FROM network_alerts AS alert
), judged AS (
    SELECT
        alert_id,
        list_filter([
            if(severity = 'Critical' AND action = 'Allowed', 'critical_allowed', NULL),
            if(flow_count > 5 AND flow_direction = 'egress', 'repeated_egress', NULL),
            if(total_bytes > 102400 AND matched_direction = 'dst', 'large_upload', NULL),
            if(indicators >= 2, 'several_indicators', NULL),
            if(instances >= 2, 'several_instances', NULL),
            if(detection_name IS NOT NULL AND action = 'Allowed', 'named_malware', NULL)
        ], lambda reason: reason IS NOT NULL) AS reasons,
        CASE
            WHEN confidence_score <> 1 THEN NULL
            WHEN action = 'Denied' AND flow_count = 1 THEN 'blocked_scan'
            WHEN match_type = 'cidr' THEN 'broad_range'
        END AS exemption
    FROM counted
)
SELECT *, len(reasons) > 0 AND exemption IS NULL AS escalate
FROM judged
