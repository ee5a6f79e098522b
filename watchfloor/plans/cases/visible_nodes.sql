-- The nodes that are shown rather than folded.
-- uses: investigation_nodes
SELECT *
FROM investigation_nodes
WHERE node_type IN ('malicious_ip', 'host', 'user') OR in_chain OR relevance >= 30
