-- The weighted edges of each host's graph.
-- uses: host_investigation, ssh_commands, address_bits, private_prefixes
WITH public_addresses AS (
    SELECT address
    FROM address_bits ANTI JOIN private_prefixes ON len(bits) = width AND starts_with(bits, prefix)
), activity AS (
    SELECT *,
        'host:' || hostname AS host_node,
        'user:' || coalesce(user_name, 'unknown') || '@' || hostname AS user_node,
        concat('port:', source_ip, ':', dst_port) AS port_node,
        (event_category = 'authentication' AND source_ip IN (FROM public_addresses)) IS TRUE AS from_outside,
        (SELECT target FROM ssh_commands WHERE ssh_commands.event_id = host_investigation.event_id) AS target
    FROM host_investigation
), edges AS (
    SELECT *, 'member' AS edge_type, host_node AS src_id, user_node AS dst_id
    FROM activity WHERE user_name <> 'unknown'
    UNION ALL SELECT *, 'ssh', host_node, 'ssh_target:' || target FROM activity WHERE target IS NOT NULL
    UNION ALL SELECT *, 'auth', 'ip:' || source_ip, user_node FROM activity WHERE from_outside
    UNION ALL SELECT *, 'escalation', user_node, user_node FROM activity
        WHERE action = 'escalation' AND NOT from_outside
    UNION ALL SELECT *, 'denied', 'denied:' || dst_port, host_node FROM activity WHERE action = 'Denied'
    UNION ALL SELECT *, 'peer', concat('netip:', source_ip), port_node FROM activity WHERE action = 'Allowed'
    UNION ALL SELECT *, 'outbound', host_node, port_node FROM activity
        WHERE action = 'Allowed' AND direction = 'outbound'
    UNION ALL SELECT *, 'inbound', port_node, host_node FROM activity
        WHERE action = 'Allowed' AND direction = 'inbound'
)
SELECT hostname, edge_type, src_id, dst_id, count(*) AS event_count, min(event_time) AS first_time
FROM edges
GROUP BY ALL
