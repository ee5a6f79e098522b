-- What a week without refresh has cost and will soon cost.
-- uses: indicator_versions
WITH judged AS (
    SELECT *,
        expires_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' AS expired,
        NOT expired AND expires_at <= TIMESTAMPTZ '2026-04-03 00:00:00+00' AS expiring
    FROM indicator_versions
    WHERE version = 1
)
SELECT
    feed_name,
    count(*) AS stored_iocs,
    count(*) FILTER (expired) AS expired_count,
    max(expires_at) FILTER (expired) AS most_recent_expiry,
    count(*) FILTER (expiring) AS expiring_soon,
    min(expires_at) FILTER (expiring) AS earliest_expiry
FROM judged
GROUP BY feed_name
