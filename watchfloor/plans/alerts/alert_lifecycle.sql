-- The alerts after four weekly runs: decided by the last action that found them, unless never decided and expired.
-- uses: weekly_clocks
WITH listed AS (
    FROM {indicator_versions with clocks = weekly_clocks}
), raised AS (
    SELECT
        alert_id, ioc_id, instance_uid, ioc_value AS observable_value, feed_name AS detection_source,
        arg_min(severity, clock) AS severity,
        min(clock) AS raised_at,
        count(*) AS flow_count,
        sum(bytes)::bigint AS total_bytes,
        min(event_time) AS first_seen_at,
        max(event_time) AS last_seen_at
    FROM {run_matches with clocks = weekly_clocks}
    WHERE is_new
    GROUP BY ALL
), orphaned AS (
    SELECT DISTINCT alert_id, 'Expired' AS expiry
    FROM raised JOIN weekly_clocks ON clock >= raised_at
    ANTI JOIN listed USING (ioc_id, clock)
), decisions AS (
    SELECT *, (SELECT min(clock) FROM weekly_clocks WHERE clock >= acted_at) AS applied_at
    FROM analyst_actions
    WHERE new_status IN ('Resolved', 'Suppressed')
)
SELECT
    alert_id, alert.instance_uid, alert.observable_value, alert.detection_source, severity,
    coalesce(new_status, expiry, 'Active') AS status,
    raised_at,
    acted_at AS decided_at,
    flow_count, total_bytes, first_seen_at, last_seen_at
FROM raised AS alert
LEFT JOIN orphaned USING (alert_id)
LEFT JOIN decisions AS decision
    ON alert.instance_uid IS NOT DISTINCT FROM decision.instance_uid
    AND alert.observable_value = decision.observable_value
    AND alert.detection_source = decision.detection_source
    AND applied_at >= raised_at
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY acted_at DESC, action_id DESC) = 1
