-- One current row per instance.
-- uses: enriched_instances
SELECT
    account_id, instance_id, region, availability_zone, name_tag, instance_type, instance_state,
    launch_time, private_ip, public_ip, private_dns_name, vpc_id, vpc_cidr, subnet_id, subnet_cidr,
    interface_ids, volume_ids, security_group_ids, last_change_type, last_capture_time
FROM enriched_instances
