-- Counts of changes and instances along several dimensions.
-- uses: config_changes, instance_inventory
WITH placed AS (
    SELECT
        'changes' AS subject,
        unnest(['change_type', 'resource_type', 'account_id']) AS dimension,
        unnest([change_type, resource_type, account_id]) AS group_value,
        capture_time
    FROM config_changes
    UNION ALL
    SELECT
        'instances',
        unnest(['account_id', 'instance_state', 'instance_type', 'region', 'availability_zone']),
        unnest([account_id, instance_state, instance_type, region, availability_zone]),
        last_capture_time
    FROM instance_inventory
)
SELECT subject, dimension, group_value, count(*) AS row_count, max(capture_time) AS newest_capture
FROM placed
GROUP BY ALL
