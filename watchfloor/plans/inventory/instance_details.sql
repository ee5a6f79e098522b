-- The fact sheet of every instance.
-- uses: enriched_instances
SELECT
    account_id, instance_id, name_tag, region, availability_zone, instance_type, instance_state,
    launch_time, image_id, key_name, iam_instance_profile_arn, private_ip, private_dns_name, public_ip,
    public_dns_name, security_group_names, storage_gb, unencrypted_volume_ids
FROM enriched_instances
