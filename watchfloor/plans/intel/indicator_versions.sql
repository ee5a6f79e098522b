-- The indicator table as of two clocks a week apart.
-- uses: clocks, feed_ingest, indicator_validation
WITH sightings AS (
    SELECT *,
        if(feed_name = 'c2_tracker', 30, 7) AS ttl_days,
        fetched_at + to_hours(48 * ttl_days) AS valid_until
    FROM indicator_validation
    JOIN feed_ingest USING (line_id, feed_name, fetched_at)
    JOIN clocks ON fetched_at <= clock
    WHERE verdict = 'public'
), marked AS (
    SELECT *,
        (fetched_at <= lag(valid_until) OVER (indicator ORDER BY fetched_at, line_id)) IS NOT TRUE AS starts,
        max(fetched_at) OVER indicator AS last_seen_at,
        max(valid_until) OVER indicator AS expires_at
    FROM sightings
    WINDOW indicator AS (PARTITION BY version, ioc_value, feed_name)
)
SELECT
    version,
    clock,
    sha256(ioc_value || '|' || feed_name) AS ioc_id,
    ioc_value, feed_name, network_address, is_network_range,
    CASE feed_name WHEN 'c2_tracker' THEN 'c2' WHEN 'compromised_hosts' THEN 'compromised' ELSE 'reputation' END
        AS threat_category,
    CASE feed_name WHEN 'c2_tracker' THEN 3 WHEN 'compromised_hosts' THEN 2
        ELSE least(greatest(coalesce(try_cast(regexp_extract(score, '^[+-]?\d+$') AS integer), 1), 1), 3)
    END AS confidence_score,
    try_cast(regexp_extract(port, '^[+-]?\d+$') AS integer) AS dest_port,
    malware AS malware_family,
    fetched_at AS first_seen_at,
    last_seen_at, ttl_days, expires_at
FROM marked
WHERE starts AND expires_at >= clock
QUALIFY row_number() OVER (PARTITION BY version, ioc_value, feed_name ORDER BY fetched_at DESC) = 1
