-- The ends of recent flows that lie in active indicators.
-- uses: all_flow_matches
SELECT
    provider, source_id, seq, matched_direction, ioc_id, match_type, ioc_value, feed_name, landed_at,
    event_time, account_id, region, instance_uid, src_ip, dst_ip, dst_port, flow_direction, action,
    packets, bytes
FROM all_flow_matches
WHERE version = 2 AND in_lookback
