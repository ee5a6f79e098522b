-- The API calls and configuration changes of every instance, in order.
-- uses: instance_inventory, instance_api_calls, config_changes
WITH entries AS (
    SELECT
        account_id, instance_id, file_id, seq, event_time, 'api' AS entry_type, operation,
        if(actor_name <> '', actor_name, 'unknown') AS actor, origin, is_read_only, status = 'Failure' AS is_failure
    FROM instance_inventory JOIN instance_api_calls USING (account_id)
    WHERE len(referenced_ids) = 0 OR list_contains(referenced_ids, instance_id)
    UNION ALL
    SELECT
        account_id, instance_id, file_id, seq, capture_time, 'config', 'Config ' || change_type,
        'AWS Config', 'config', false, false
    FROM instance_inventory JOIN config_changes USING (account_id)
    WHERE resource_id = instance_id AND starts_with(resource_type, 'AWS::EC2::')
)
SELECT
    account_id,
    instance_id,
    row_number() OVER (PARTITION BY account_id, instance_id ORDER BY event_time, entry_type, file_id, seq)
        AS entry_number,
    event_time, entry_type, operation, actor, origin, is_read_only, is_failure,
    NOT (origin = 'service' OR is_read_only) AS shown_by_default
FROM entries
WHERE event_time IS NOT NULL
