-- The matches of all flows for both clocks, and whether each lies in the 30-day lookback.
-- uses: flows_unified, listed_addresses
WITH ends AS (
    SELECT *, 'src' AS matched_direction, src_ip AS address FROM flows_unified
    UNION ALL
    SELECT *, 'dst', dst_ip FROM flows_unified
)
SELECT
    *,
    if(is_network_range, 'cidr', 'exact') AS match_type,
    sha256(concat(instance_uid, '|', ioc_value, '|', feed_name, '|ti_network')) AS alert_id,
    CASE confidence_score WHEN 3 THEN 'Critical' WHEN 2 THEN 'High' ELSE 'Medium' END AS severity,
    landed_at BETWEEN clock - INTERVAL 720 HOUR AND clock AS in_lookback
FROM ends JOIN listed_addresses USING (address)
WHERE dest_port IS NULL OR dest_port = dst_port
