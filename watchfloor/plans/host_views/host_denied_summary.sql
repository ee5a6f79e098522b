-- Each host's other traffic per management port.
-- uses: management_flows
SELECT
    hostname, provider, dst_port, port_label,
    min(event_time) AS first_time,
    count(*) AS flow_count,
    count(DISTINCT src_ip) AS unique_src_ips,
    count(DISTINCT dst_ip) AS unique_dst_ips,
    sum(bytes)::bigint AS bytes
FROM management_flows
WHERE action <> 'Allowed'
GROUP BY ALL
