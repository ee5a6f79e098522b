-- The latest decision of analysts on each alert.
-- uses: network_alerts
SELECT
    alert_id,
    severity,
    coalesce(new_status, 'Active') AS status,
    acted_at AS decided_at,
    analyst AS decided_by,
    count(action_id) OVER (PARTITION BY alert_id) AS action_count
FROM network_alerts AS alert
LEFT JOIN (SELECT DISTINCT * FROM analyst_actions WHERE new_status IN ('Resolved', 'Suppressed')) AS decision
    ON alert.instance_uid IS NOT DISTINCT FROM decision.instance_uid
    AND alert.observable_value = decision.observable_value
    AND alert.detection_source = decision.detection_source
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY acted_at DESC, action_id DESC) = 1
