-- The order in which instances met a shared indicator.
-- uses: network_alerts
WITH contacts AS (
    SELECT observable_value, instance_uid, min(first_seen_at) AS first_seen_at, max(last_seen_at) AS last_seen_at
    FROM network_alerts
    WHERE instance_uid IS NOT NULL
    GROUP BY ALL
)
SELECT
    observable_value,
    instance_uid,
    count(*) OVER indicator AS instance_count,
    row_number() OVER (indicator ORDER BY first_seen_at NULLS LAST, instance_uid) AS contact_order,
    first_seen_at,
    last_seen_at,
    date_sub('second', min(first_seen_at) OVER indicator, first_seen_at) AS seconds_after_first
FROM contacts
WINDOW indicator AS (PARTITION BY observable_value)
QUALIFY instance_count >= 2
