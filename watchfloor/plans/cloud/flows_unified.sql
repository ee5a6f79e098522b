-- The flows of three clouds in one schema.
-- uses: aws_flow_ingest, azure_flow_ingest, gcp_flow_ingest
WITH flows AS (
    SELECT 'AWS' AS provider, line_id AS source_id, 1 AS seq, landed_at, flow.*
    FROM aws_flow_ingest AS flow JOIN aws_flow_lines USING (line_id)
    UNION ALL BY NAME
    SELECT 'Azure' AS provider, file_id AS source_id, landed_at, flow.*
    FROM azure_flow_ingest AS flow JOIN azure_flow_files USING (file_id)
    UNION ALL BY NAME
    SELECT 'GCP' AS provider, line_id AS source_id, 1 AS seq, landed_at, flow.*
    FROM gcp_flow_ingest AS flow JOIN gcp_flow_entries USING (line_id)
)
SELECT
    provider, source_id, seq, landed_at, event_time, account_id, region, instance_uid, vpc_uid,
    src_ip, src_port, dst_ip, dst_port, protocol_num,
    CASE direction_id WHEN 1 THEN 'ingress' WHEN 2 THEN 'egress' ELSE 'unknown' END AS flow_direction,
    action, packets, bytes
FROM flows
