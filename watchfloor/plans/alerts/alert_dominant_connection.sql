-- The connection with most flows of each alert.
-- uses: all_flow_matches
WITH connections AS (
    SELECT
        alert_id, src_ip, dst_ip, dst_port, flow_direction, action, matched_direction,
        count(*) AS flow_count,
        sum(bytes)::bigint AS total_bytes
    FROM all_flow_matches
    WHERE version = 2 AND in_lookback
    GROUP BY ALL
)
SELECT *, count(*) OVER alert AS connection_count
FROM connections
WINDOW alert AS (PARTITION BY alert_id)
QUALIFY row_number() OVER (
    alert ORDER BY flow_count DESC, src_ip, dst_ip, dst_port, flow_direction, action, matched_direction) = 1
