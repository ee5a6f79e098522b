-- The tuples of Azure flow log files as typed network events.
WITH by_record AS (
    SELECT file_id, unnest(records) AS r, generate_subscripts(records, 1) AS i FROM azure_flow_files
), by_acl AS (
    SELECT file_id, i, r."time" AS record_time, r.targetResourceID AS target, r.macAddress AS mac,
        unnest(r.flowRecords.flows) AS acl, generate_subscripts(r.flowRecords.flows, 1) AS j
    FROM by_record
), by_rule AS (
    SELECT * EXCLUDE (acl), acl.aclID AS acl_id,
        unnest(acl.flowGroups) AS g, generate_subscripts(acl.flowGroups, 1) AS k
    FROM by_acl
), by_tuple AS (
    SELECT * EXCLUDE (g), g."rule" AS rule_name,
        unnest(g.flowTuples) AS flow, generate_subscripts(g.flowTuples, 1) AS l
    FROM by_rule
), fields AS (
    SELECT *, list_transform(string_split(flow, ','), lambda x: nullif(x, '')) AS f FROM by_tuple
), numbers AS (
    SELECT *, list_transform(f, lambda x: try_cast(regexp_extract(x, '^[+-]?\d+$') AS bigint)) AS n FROM fields
)
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY i, j, k, l)::integer AS seq,
    CASE
        WHEN n[1] BETWEEN 0 AND 99999999999 THEN make_timestamptz(n[1] * 1000000)
        WHEN n[1] BETWEEN 0 AND 253402300799999 THEN make_timestamptz(n[1] * 1000)
        ELSE try_cast(regexp_extract(record_time,
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz)
    END AS event_time,
    coalesce(string_split(target, '/')[3], 'unknown') AS account_id,
    'unknown' AS region,
    f[2] AS src_ip,
    try_cast(n[4] AS integer) AS src_port,
    f[3] AS dst_ip,
    try_cast(n[5] AS integer) AS dst_port,
    try_cast(n[6] AS integer) AS protocol_num,
    CASE f[7] WHEN 'I' THEN 1 WHEN 'O' THEN 2 ELSE 0 END AS direction_id,
    if(f[8] = 'D', 'Denied', 'Allowed') AS action,
    coalesce(n[10], 0) + coalesce(n[12], 0) AS packets,
    coalesce(n[11], 0) + coalesce(n[13], 0) AS bytes,
    rule_name,
    acl_id,
    mac
FROM numbers
