-- The ten indicators behind most alerts.
-- uses: network_alerts
WITH indicators AS (
    SELECT
        observable_value, detection_source, detection_name, severity,
        count(*) AS alert_rows,
        sum(flow_count)::bigint AS total_flows,
        sum(total_bytes)::bigint AS total_bytes
    FROM network_alerts
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY alert_rows DESC, total_flows DESC, observable_value, detection_source)::integer
        AS place,
    *
FROM indicators
QUALIFY place <= 10
