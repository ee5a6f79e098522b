-- The latest change of every resource.
-- uses: config_changes
SELECT
    account_id, resource_type, resource_id, file_id, seq, capture_time, change_type, region,
    availability_zone, configuration, tags, relationships,
    count(*) OVER history AS change_count
FROM config_changes
WHERE account_id IS NOT NULL AND resource_type IS NOT NULL AND resource_id IS NOT NULL
WINDOW history AS (PARTITION BY account_id, resource_type, resource_id)
QUALIFY row_number() OVER (history ORDER BY capture_time DESC NULLS LAST, file_id DESC, seq DESC) = 1
