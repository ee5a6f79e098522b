-- The labelled nodes of each host's graph.
-- uses: host_investigation, host_graph_edges, address_labels
WITH nodes AS (
    SELECT hostname, 'host:' || hostname AS node_id FROM host_investigation
    UNION SELECT hostname, unnest([src_id, dst_id]) FROM host_graph_edges
), kinds (prefix, node_type, base_size) AS (
    VALUES ('host', 'host', 25), ('user', 'user', 15), ('ip', 'external_ip', 20), ('ssh_target', 'ssh_target', 18),
        ('netip', 'network_ip', 18), ('denied', 'denied_summary', 14), ('port', 'network_port', 10)
), users AS (
    SELECT
        hostname,
        'user:' || coalesce(user_name, 'unknown') || '@' || hostname AS node_id,
        count(*) AS event_count,
        count(*) FILTER (event_category = 'process_execution') AS command_count,
        count(*) FILTER (event_category = 'account_change') AS account_change_count
    FROM host_investigation
    GROUP BY ALL
)
SELECT
    hostname, node_id, node_type,
    least(40, base_size + coalesce(event_count, 0))::integer AS node_size,
    event_count, command_count, account_change_count,
    label AS known_host
FROM nodes
JOIN kinds ON prefix = split_part(node_id, ':', 1)
LEFT JOIN users USING (hostname, node_id)
LEFT JOIN address_labels ON ip = regexp_extract(node_id, '^(?:ip|netip|ssh_target):(.*)', 1)
