-- GCP flow log entries as typed network events.
SELECT
    line_id,
    coalesce(
        try_cast(regexp_extract(entry."timestamp",
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz),
        try_cast(regexp_extract(entry.receiveTimestamp,
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz)) AS event_time,
    400106::bigint AS type_uid,
    coalesce(entry.resource.labels.project_id, 'unknown') AS account_id,
    coalesce(entry.resource.labels.location, 'unknown') AS region,
    entry.jsonPayload.connection.src_ip AS src_ip,
    entry.jsonPayload.connection.src_port AS src_port,
    entry.jsonPayload.connection.dest_ip AS dst_ip,
    entry.jsonPayload.connection.dest_port AS dst_port,
    entry.jsonPayload.connection.protocol AS protocol_num,
    CASE entry.jsonPayload.reporter WHEN 'SRC' THEN 2 WHEN 'DEST' THEN 1 ELSE 0 END AS direction_id,
    'Allowed' AS action,
    coalesce(try_cast(regexp_extract(entry.jsonPayload.packets_sent, '^[+-]?\d+$') AS bigint), 0) AS packets,
    coalesce(try_cast(regexp_extract(entry.jsonPayload.bytes_sent, '^[+-]?\d+$') AS bigint), 0) AS bytes,
    entry.insertId AS insert_id
FROM gcp_flow_entries
WHERE entry IS NOT NULL
