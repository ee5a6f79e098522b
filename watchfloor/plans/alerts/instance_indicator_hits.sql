-- What each instance has touched.
-- uses: network_alerts
SELECT
    instance_uid,
    count(*) AS alert_count,
    count(*) FILTER (severity = 'Critical') AS critical_alerts,
    count(DISTINCT observable_value) AS indicator_count,
    list_sort(list(DISTINCT detection_source)) AS feeds,
    list_sort(list(DISTINCT threat_category)) AS threat_categories,
    sum(flow_count)::bigint AS total_flows,
    min(alert.first_seen_at) AS first_seen_at,
    max(alert.last_seen_at) AS last_seen_at,
    first(observable_value ORDER BY alert.last_seen_at DESC NULLS LAST, alert_id) AS latest_observable
FROM network_alerts AS alert
WHERE instance_uid IS NOT NULL
GROUP BY instance_uid
