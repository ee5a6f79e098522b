-- How much of each feed's latest fetch is usable.
-- uses: indicator_validation
WITH latest AS (
    SELECT * FROM indicator_validation QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY feed_name)
)
SELECT
    feed_name,
    fetched_at,
    count(*) AS raw_rows,
    count(*) FILTER (verdict = 'invalid') AS invalid_rows,
    count(*) FILTER (verdict = 'private') AS private_rows,
    count(*) FILTER (verdict = 'public') AS public_rows,
    count(DISTINCT ioc_value) FILTER (verdict = 'public') AS distinct_indicators,
    count(DISTINCT ioc_value) FILTER (verdict = 'public' AND is_network_range) AS range_indicators
FROM latest
GROUP BY ALL
