-- The short name of the latest holder of each address.
-- uses: instance_inventory
WITH holders AS (
    SELECT *, unnest(list_distinct([private_ip, public_ip])) AS ip
    FROM instance_inventory
    WHERE private_ip IS NOT NULL
)
SELECT
    ip,
    if(private_dns_name <> '', split_part(private_dns_name, '.', 1), private_ip) AS label,
    instance_id,
    count(*) OVER (PARTITION BY ip) AS holder_count
FROM holders
WHERE ip <> ''
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY last_capture_time DESC NULLS LAST, account_id, instance_id) = 1
