-- What all copies of each silver event share.
-- uses: silver_host_rows
SELECT DISTINCT event_id, silver_table, event_time
FROM silver_host_rows
