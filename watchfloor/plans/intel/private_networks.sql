-- Private, loopback, link-local and carrier-grade NAT space.
SELECT * FROM (VALUES
    ('10.0.0.0', 8), ('172.16.0.0', 12), ('192.168.0.0', 16), ('127.0.0.0', 8), ('169.254.0.0', 16),
    ('100.64.0.0', 10), ('::1', 128), ('fc00::', 7)
) AS network (address, prefix_length)
