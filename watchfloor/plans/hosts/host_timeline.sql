-- Every event of every host once, numbered in time order.
-- uses: host_authentications, host_process_executions, host_account_changes, host_system_events
WITH aligned AS (
    SELECT *, 'authentication' AS event_category, concat_ws(' ', auth_method, 'from', source_ip) AS detail
    FROM host_authentications
    UNION ALL BY NAME
    SELECT *, 'process_execution' AS event_category, 'executed' AS action, command_line AS detail
    FROM host_process_executions
    UNION ALL BY NAME
    SELECT *, 'account_change' AS event_category, acting_user AS user_name, 'unknown' AS status,
        concat_ws(' -> ', acting_user, target_user) AS detail
    FROM host_account_changes
    UNION ALL BY NAME
    SELECT *, 'system_event' AS event_category, 'system' AS action, 'unknown' AS status, message AS detail
    FROM host_system_events
), once AS (
    SELECT *
    FROM (SELECT * REPLACE (nullif(user_name, '') AS user_name) FROM aligned)
    WHERE event_time IS NOT NULL AND hostname <> ''
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY hostname, os_type, user_name, action, detail, source_ip, status, program) = 1
)
SELECT
    event_id,
    hostname,
    row_number() OVER (PARTITION BY hostname ORDER BY event_time, event_id) AS entry_number,
    event_time, os_type, user_name, event_category, action, detail, source_ip, status, program
FROM once
