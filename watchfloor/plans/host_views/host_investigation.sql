-- Each host's events of the last week, and its connections as further events.
-- uses: host_timeline, host_allowed_connections, host_denied_summary
SELECT
    hostname, event_time, event_id, event_category, user_name, action, detail, source_ip,
    NULL::varchar AS direction, NULL::integer AS dst_port
FROM host_timeline
WHERE event_time BETWEEN TIMESTAMPTZ '2026-03-25 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND (event_category = 'process_execution' AND regexp_full_match(detail, '#\s*\d+\s*')) IS NOT TRUE
UNION ALL
SELECT
    hostname, first_time, NULL, 'network_connection', NULL, 'Allowed',
    concat(direction, ' ', port_label, ' (', dst_port, ') ', src_ip, ' → ', dst_ip, ' [Allowed] ',
           flow_count, ' flows, ', coalesce(bytes, 0), ' bytes'),
    remote_ip, direction, dst_port
FROM host_allowed_connections
UNION ALL
SELECT
    hostname, first_time, NULL, 'network_connection', NULL, 'Denied',
    concat('Denied ', port_label, ' (', dst_port, '): ', flow_count, ' attempts from ', unique_src_ips, ' IPs, ',
           coalesce(bytes, 0), ' bytes'),
    NULL, 'inbound', dst_port
FROM host_denied_summary
