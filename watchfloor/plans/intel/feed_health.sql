-- When each feed was last fetched.
-- uses: feed_ingest
WITH fetched AS (
    SELECT *, max(fetched_at) OVER (PARTITION BY feed_name) AS last_fetched
    FROM feed_ingest
    WHERE fetched_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
SELECT
    feed_name,
    last_fetched,
    count(*) FILTER (fetched_at = last_fetched) AS rows_in_last_fetch,
    count(*) FILTER (fetched_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00') AS rows_last_2_days,
    date_sub('hour', last_fetched, TIMESTAMPTZ '2026-04-01 00:00:00+00') AS hours_since_fetch,
    hours_since_fetch > 25 AS is_stale
FROM fetched
GROUP BY feed_name, last_fetched
