-- The interfaces, volumes and security groups of each instance.
-- uses: decoded_resources
WITH related AS (
    SELECT DISTINCT account_id, resource_id AS instance_id, unnest(relationships) AS relationship
    FROM decoded_resources
    WHERE resource_type = 'AWS::EC2::Instance'
), attachable AS (
    SELECT
        *,
        CASE resource_type
            WHEN 'AWS::EC2::NetworkInterface' THEN 'interface'
            WHEN 'AWS::EC2::Volume' THEN 'volume'
            WHEN 'AWS::EC2::SecurityGroup' THEN 'security_group'
        END AS kind,
        if(kind = 'interface', config, NULL) AS interface,
        if(kind = 'volume', config, NULL) AS volume,
        if(kind = 'security_group', config, NULL) AS firewall
    FROM decoded_resources
)
SELECT
    related.account_id,
    instance_id,
    kind,
    resource_id AS attached_id,
    change_type,
    interface ->> 'privateIpAddress' AS private_ip,
    interface ->> '$.association.publicIp' AS public_ip,
    try_cast(regexp_extract(volume ->> 'size', '^[+-]?\d+$') AS integer) AS size_gb,
    volume ->> 'volumeType' AS volume_type,
    CASE (volume -> 'encrypted')::varchar WHEN 'true' THEN true WHEN 'false' THEN false END AS encrypted,
    firewall ->> 'groupName' AS group_name,
    if(json_type(firewall, '$.ipPermissions') = 'ARRAY', json_array_length(firewall, '$.ipPermissions'), NULL)::integer
        AS inbound_rule_count
FROM related
JOIN attachable ON attachable.account_id = related.account_id
    AND resource_type = relationship.resource_type AND resource_id = relationship.resource_id
WHERE kind IS NOT NULL
