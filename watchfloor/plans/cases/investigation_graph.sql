-- The shown nodes with their degrees, and one node for all the others.
-- uses: investigation_nodes, visible_nodes, investigation_graph_edges
SELECT
    investigation_id, node_id, node_type, label,
    (SELECT count(*) FROM investigation_graph_edges AS edge
     WHERE edge.investigation_id = node.investigation_id AND node_id IN (src_id, dst_id)) AS edge_count,
    0::bigint AS hidden_count
FROM visible_nodes AS node
UNION ALL
SELECT investigation_id, 'cluster:collapsed', 'cluster', count(*) || ' events', 0, count(*)
FROM investigation_nodes ANTI JOIN visible_nodes USING (investigation_id, node_id)
GROUP BY investigation_id
