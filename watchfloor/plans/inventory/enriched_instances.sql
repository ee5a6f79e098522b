-- Each instance with everything that the inventory and its reports show.
-- uses: decoded_resources, instance_attachments
WITH attached AS (
    SELECT
        account_id,
        instance_id AS resource_id,
        list(attached_id ORDER BY attached_id) FILTER (kind = 'interface') AS interfaces,
        list(attached_id ORDER BY attached_id) FILTER (kind = 'volume') AS volumes,
        list(attached_id ORDER BY attached_id) FILTER (NOT encrypted) AS plain_volumes,
        list(attached_id ORDER BY attached_id) FILTER (kind = 'security_group') AS firewalls,
        list(group_name ORDER BY group_name) FILTER (group_name IS NOT NULL) AS firewall_names,
        sum(size_gb) AS gigabytes
    FROM instance_attachments
    GROUP BY ALL
), blocks AS (
    SELECT account_id AS owner, resource_type AS block_type, resource_id AS block_id, config ->> 'cidrBlock' AS cidr
    FROM decoded_resources
)
SELECT
    account_id,
    resource_id AS instance_id,
    region,
    availability_zone,
    tag_object,
    tag_object ->> 'Name' AS name_tag,
    config ->> 'instanceType' AS instance_type,
    try_cast(config ->> 'state' AS json) ->> 'name' AS instance_state,
    try_cast(regexp_extract(config ->> 'launchTime',
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz) AS launch_time,
    config ->> 'imageId' AS image_id,
    config ->> 'keyName' AS key_name,
    config ->> '$.iamInstanceProfile.arn' AS iam_instance_profile_arn,
    config ->> 'privateIpAddress' AS private_ip,
    config ->> 'publicIpAddress' AS public_ip,
    config ->> 'privateDnsName' AS private_dns_name,
    config ->> 'publicDnsName' AS public_dns_name,
    config ->> 'vpcId' AS vpc_id,
    vpc.cidr AS vpc_cidr,
    config ->> 'subnetId' AS subnet_id,
    subnet.cidr AS subnet_cidr,
    coalesce(interfaces, []) AS interface_ids,
    coalesce(volumes, []) AS volume_ids,
    coalesce(plain_volumes, []) AS unencrypted_volume_ids,
    coalesce(firewalls, []) AS security_group_ids,
    coalesce(firewall_names, []) AS security_group_names,
    coalesce(gigabytes, 0)::bigint AS storage_gb,
    change_type AS last_change_type,
    capture_time AS last_capture_time
FROM decoded_resources
LEFT JOIN attached USING (account_id, resource_id)
LEFT JOIN blocks AS vpc
    ON vpc.owner = account_id AND vpc.block_type = 'AWS::EC2::VPC' AND vpc.block_id = (config ->> 'vpcId')
LEFT JOIN blocks AS subnet
    ON subnet.owner = account_id AND subnet.block_type = 'AWS::EC2::Subnet'
    AND subnet.block_id = (config ->> 'subnetId')
WHERE resource_type = 'AWS::EC2::Instance'
