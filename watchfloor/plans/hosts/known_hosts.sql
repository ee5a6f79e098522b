-- The hosts that the silver tables name.
-- uses: silver_host_rows
SELECT hostname, count(*) AS row_count, min(event_time) AS first_time, max(event_time) AS last_time
FROM silver_host_rows
WHERE hostname <> ''
GROUP BY hostname
