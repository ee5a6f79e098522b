-- The edges whose two ends are shown.
-- uses: investigation_edges, visible_nodes
SELECT edge.*
FROM investigation_edges AS edge
SEMI JOIN visible_nodes AS origin ON origin.investigation_id = edge.investigation_id AND origin.node_id = src_id
SEMI JOIN visible_nodes AS target ON target.investigation_id = edge.investigation_id AND target.node_id = dst_id
