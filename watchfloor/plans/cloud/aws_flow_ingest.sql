-- AWS flow log lines as typed network events.
WITH fields AS (
    SELECT line_id, list_transform(string_split(line, ' '), lambda x: if(x IN ('', '-'), NULL, x)) AS f
    FROM aws_flow_lines
    WHERE line <> '' AND split_part(line, ' ', 1) <> 'version'
), timed AS (
    SELECT
        *,
        try_cast(regexp_extract(f[11], '^[+-]?\d+$') AS bigint) AS start_epoch,
        try_cast(regexp_extract(f[12], '^[+-]?\d+$') AS bigint) AS end_epoch
    FROM fields
)
SELECT
    line_id,
    to_timestamp(if(end_epoch BETWEEN 0 AND 253402300799, end_epoch, NULL)) AS event_time,
    to_timestamp(if(start_epoch BETWEEN 0 AND 253402300799, start_epoch, NULL)) AS start_time,
    400106::bigint AS type_uid,
    f[2] AS account_id,
    f[22] AS region,
    f[17] AS instance_uid,
    f[15] AS vpc_uid,
    f[4] AS src_ip,
    try_cast(regexp_extract(f[6], '^[+-]?\d+$') AS integer) AS src_port,
    f[5] AS dst_ip,
    try_cast(regexp_extract(f[7], '^[+-]?\d+$') AS integer) AS dst_port,
    try_cast(regexp_extract(f[8], '^[+-]?\d+$') AS integer) AS protocol_num,
    CASE f[19] WHEN 'IPv4' THEN '4' WHEN 'IPv6' THEN '6' ELSE f[19] END AS protocol_ver,
    CASE f[28] WHEN 'ingress' THEN 1 WHEN 'egress' THEN 2 ELSE 0 END AS direction_id,
    CASE f[13] WHEN 'ACCEPT' THEN 'Allowed' WHEN 'REJECT' THEN 'Denied' ELSE 'Unknown' END AS action,
    f[14] AS log_status,
    if(f[14] = 'OK', 1, 2) AS status_id,
    try_cast(regexp_extract(f[9], '^[+-]?\d+$') AS bigint) AS packets,
    try_cast(regexp_extract(f[10], '^[+-]?\d+$') AS bigint) AS bytes
FROM timed
