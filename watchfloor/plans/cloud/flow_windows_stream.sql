-- Flow totals per ten minutes, account and action.
-- uses: flows_unified
WITH placed AS (
    SELECT *, to_timestamp(floor(epoch(event_time) / 600) * 600) AS window_start
    FROM flows_unified
    WHERE event_time IS NOT NULL
)
SELECT
    window_start, provider, account_id, action,
    count(*) AS flow_count,
    sum(bytes)::bigint AS bytes,
    sum(packets)::bigint AS packets,
    count(*) FILTER (landed_at > window_start + INTERVAL 20 MINUTE) AS late_count
FROM placed
GROUP BY ALL
