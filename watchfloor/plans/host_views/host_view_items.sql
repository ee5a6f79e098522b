-- What the default and the focused view show.
-- uses: host_investigation, host_graph_nodes, host_graph_edges
WITH items AS (
    SELECT hostname, 'event' AS kind, event_category AS category, event_id AS item_id,
           NULL::varchar AS dst_id, event_time, detail, user_name IS NOT DISTINCT FROM 'root' AS of_root
    FROM host_investigation
    UNION ALL
    SELECT hostname, 'node',
           CASE WHEN node_type IN ('host', 'user') THEN 'structural' WHEN node_type = 'external_ip' THEN 'authentication'
                WHEN node_type = 'ssh_target' THEN 'process_execution' ELSE 'network_connection' END,
           node_id, NULL, NULL, NULL, node_id = 'user:root@' || hostname
    FROM host_graph_nodes
    UNION ALL
    SELECT hostname, 'edge',
           CASE WHEN edge_type = 'member' THEN 'structural' WHEN edge_type IN ('auth', 'escalation') THEN 'authentication'
                WHEN edge_type = 'ssh' THEN 'process_execution' ELSE 'network_connection' END,
           src_id, dst_id, NULL, NULL, 'user:root@' || hostname IN (src_id, dst_id)
    FROM host_graph_edges
)
SELECT 'default' AS view_name, * EXCLUDE (of_root) FROM items WHERE category <> 'system_event'
UNION ALL
SELECT 'focused', * EXCLUDE (of_root) FROM items
WHERE category NOT IN ('system_event', 'network_connection') AND NOT of_root
