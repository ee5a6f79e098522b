-- The alerts of all flows, however old.
-- uses: all_flow_matches
SELECT
    alert_id,
    instance_uid,
    ioc_id AS observable_id,
    ioc_value AS observable_value,
    feed_name AS detection_source,
    severity,
    count(*) AS flow_count,
    sum(bytes)::bigint AS total_bytes,
    sum(packets)::bigint AS total_packets,
    min(event_time) AS first_seen_at,
    max(event_time) AS last_seen_at
FROM all_flow_matches
WHERE version = 2
GROUP BY ALL
