-- The active indicators by feed, category and confidence.
-- uses: indicator_refresh
SELECT
    feed_name, threat_category, confidence_score,
    count(*) AS active_iocs,
    count(*) FILTER (is_network_range) AS range_iocs,
    count(dest_port) AS port_bound_iocs,
    count(*) FILTER (expires_at <= TIMESTAMPTZ '2026-04-02 00:00:00+00') AS expiring_within_24h,
    min(expires_at) AS soonest_expiry,
    max(last_seen_at) AS freshest_seen
FROM indicator_refresh
WHERE expires_at > TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY ALL
