-- The management traffic of hosts with a guessed address.
-- uses: host_address_fallback
SELECT
    hostname,
    ip AS host_ip,
    flow.provider,
    if(flow.action = 'Allowed', 'Allowed', 'Denied') AS action,
    if(flow.action = 'Allowed' AND is_outbound, 'outbound', 'inbound') AS direction,
    if(flow.action = 'Allowed', flow.src_ip, NULL) AS src_ip,
    if(flow.action = 'Allowed', flow.dst_ip, NULL) AS dst_ip,
    dst_port,
    min(event_time) AS first_time,
    count(*) AS flow_count,
    count(DISTINCT flow.src_ip) AS unique_src_ips,
    sum(bytes)::bigint AS bytes
FROM {management_flows with host_addresses = host_address_fallback} AS flow
JOIN host_address_fallback USING (hostname)
GROUP BY ALL
