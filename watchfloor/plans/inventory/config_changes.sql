-- One change per configuration item.
WITH items AS (
    SELECT
        file_id,
        generate_subscripts(configuration_items, 1)::integer AS seq,
        unnest(configuration_items) AS item
    FROM aws_config_files
    WHERE ends_with(source_file, '.json.gz')
)
SELECT
    file_id,
    seq,
    item.awsAccountId AS account_id,
    item.awsRegion AS region,
    item.availabilityZone AS availability_zone,
    item.resourceType AS resource_type,
    item.resourceId AS resource_id,
    try_cast(regexp_extract(item.configurationItemCaptureTime,
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz) AS capture_time,
    try_cast(regexp_extract(item.resourceCreationTime,
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz) AS creation_time,
    item.configurationItemStatus AS status,
    CASE status
        WHEN 'ResourceDiscovered' THEN 'INSERT'
        WHEN 'OK' THEN 'UPDATE'
        WHEN 'ResourceDeleted' THEN 'DELETE'
        WHEN 'ResourceNotRecorded' THEN 'NOT_RECORDED'
        ELSE 'UNKNOWN'
    END AS change_type,
    item.configuration AS configuration,
    item.tags AS tags,
    [{'resource_type': r.resourceType, 'resource_id': r.resourceId} FOR r IN item.relationships] AS relationships
FROM items
