-- Flow totals without the flows of the second run whose cloud had passed their window in the first.
-- uses: flows_unified
WITH placed AS (
    SELECT *,
        to_timestamp(floor(epoch(event_time) / 600) * 600) AS window_start,
        landed_at <= TIMESTAMPTZ '2026-03-28 00:00:00+00' AS in_first_run
    FROM flows_unified
    WHERE event_time IS NOT NULL
), judged AS (
    SELECT *, (NOT in_first_run AND window_start + INTERVAL 20 MINUTE <= max(event_time)
        FILTER (in_first_run AND event_time <= landed_at) OVER (PARTITION BY provider)) IS TRUE AS ignored
    FROM placed
)
SELECT
    window_start, provider, account_id, action,
    count(*) AS arrived_count,
    count(*) FILTER (NOT ignored) AS flow_count,
    count(*) FILTER (ignored) AS ignored_count,
    (sum(bytes) FILTER (NOT ignored))::bigint AS bytes,
    (sum(packets) FILTER (NOT ignored))::bigint AS packets
FROM judged
GROUP BY ALL
