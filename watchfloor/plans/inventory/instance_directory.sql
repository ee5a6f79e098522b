-- Every instance with its display name, tags and security groups.
-- uses: enriched_instances
SELECT
    account_id,
    instance_id,
    coalesce(name_tag, '') AS display_name,
    region,
    instance_state,
    coalesce((
        SELECT list_sort(list(key || '=' || (value ->> '$'))) FROM json_each(tag_object) WHERE type = 'VARCHAR'
    ), []) AS tag_list,
    security_group_names,
    len(interface_ids)::integer AS interface_count,
    len(volume_ids)::integer AS volume_count,
    len(security_group_ids)::integer AS security_group_count
FROM enriched_instances
