-- The true numbers of distinct blocked addresses, which the plan estimates.
-- uses: flows_unified
WITH blocked AS (
    SELECT *, unnest([strftime(timezone('UTC', event_time), '%Y-%m-%d'), 'all']) AS period
    FROM flows_unified
    WHERE action <> 'Allowed' AND event_time IS NOT NULL AND dst_port IS NOT NULL
)
SELECT
    provider, dst_port, period,
    count(*) AS flow_count,
    count(DISTINCT src_ip) AS src_ips,
    count(DISTINCT dst_ip) AS dst_ips
FROM blocked
GROUP BY ALL
