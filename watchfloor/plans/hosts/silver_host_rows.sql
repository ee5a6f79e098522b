-- The rows of the four silver host tables together.
-- uses: host_authentications, host_process_executions, host_account_changes, host_system_events
SELECT 'host_authentications' AS silver_table, * FROM host_authentications
UNION ALL BY NAME SELECT 'host_process_executions' AS silver_table, * FROM host_process_executions
UNION ALL BY NAME SELECT 'host_account_changes' AS silver_table, * FROM host_account_changes
UNION ALL BY NAME SELECT 'host_system_events' AS silver_table, * FROM host_system_events
