-- The alert table as of two clocks a week apart.
-- uses: all_flow_matches
SELECT
    version,
    alert_id,
    'ti_network' AS alert_type,
    'Active' AS status,
    severity,
    confidence_score,
    concat('Threat Intel Network Hit: ', ioc_value, ' (' || malware_family || ')', ' [', feed_name, ']') AS title,
    instance_uid,
    ioc_id AS observable_id,
    if(is_network_range, 'cidr', 'ip') AS observable_type,
    ioc_value AS observable_value,
    feed_name AS detection_source,
    malware_family AS detection_name,
    threat_category, account_id, region, src_ip, dst_ip, dst_port, flow_direction, action,
    matched_direction, match_type,
    count(*) OVER alert AS flow_count,
    (sum(bytes) OVER alert)::bigint AS total_bytes,
    (sum(packets) OVER alert)::bigint AS total_packets,
    min(event_time) OVER alert AS first_seen_at,
    max(event_time) OVER alert AS last_seen_at
FROM all_flow_matches
WHERE in_lookback
WINDOW alert AS (PARTITION BY version, instance_uid, ioc_id)
QUALIFY row_number() OVER (alert ORDER BY event_time NULLS LAST, provider, source_id, seq, matched_direction) = 1
