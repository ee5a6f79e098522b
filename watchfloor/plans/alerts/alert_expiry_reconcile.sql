-- The earlier alerts, expired where their indicator is gone now.
-- uses: alert_versions, indicator_refresh
SELECT
    alert_id,
    if(observable_id IN (SELECT ioc_id FROM indicator_refresh), 'Active', 'Expired') AS status,
    observable_id, observable_value, detection_source, flow_count
FROM alert_versions
WHERE version = 1
