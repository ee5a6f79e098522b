-- The landed configuration files and what they hold.
SELECT
    file_id,
    source_file,
    landed_at AS ingested_at,
    len(configuration_items)::integer AS item_count,
    coalesce(list_sort(list_distinct([item.resourceType FOR item IN configuration_items])), [])
        AS resource_types
FROM aws_config_files
WHERE ends_with(source_file, '.json.gz')
