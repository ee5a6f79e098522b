-- Each host's flows on management ports in the last week, once each.
-- uses: flows_unified, host_addresses
SELECT
    flow.*,
    hostname,
    list_contains(ips, src_ip) IS TRUE AS is_outbound,
    CASE dst_port WHEN 22 THEN 'SSH' WHEN 3389 THEN 'RDP' WHEN 443 THEN 'HTTPS' WHEN 80 THEN 'HTTP' END
        AS port_label
FROM flows_unified AS flow
JOIN (SELECT hostname, list(ip) AS ips FROM host_addresses GROUP BY hostname)
    ON list_contains(ips, src_ip) OR list_contains(ips, dst_ip)
WHERE dst_port IN (22, 3389, 443, 80)
    AND event_time BETWEEN TIMESTAMPTZ '2026-03-25 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
