-- What trimming the raw table to fourteen days deletes and keeps.
-- uses: feed_ingest
WITH judged AS (
    SELECT *, fetched_at >= TIMESTAMPTZ '2026-03-18 00:00:00+00' AS stays FROM feed_ingest
)
SELECT
    feed_name,
    count(*) FILTER (NOT stays) AS deleted_rows,
    count(*) FILTER (stays) AS kept_rows,
    count(DISTINCT fetched_at) FILTER (stays) AS kept_fetches,
    min(fetched_at) FILTER (stays) AS oldest_kept
FROM judged
GROUP BY feed_name
