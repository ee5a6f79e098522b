-- The readable lines of the GCP asset exports.
WITH assets AS (
    SELECT *, if(json_type(try_cast(line AS json)) = 'OBJECT', try_cast(line AS json), NULL) AS doc
    FROM gcp_asset_lines
)
SELECT
    line_id,
    doc ->> 'name' AS asset_name,
    doc ->> 'asset_type' AS asset_type,
    try_cast(regexp_extract(doc ->> 'update_time',
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz) AS update_time,
    if(json_type(doc, '$.ancestors') = 'ARRAY', doc ->> '$.ancestors[*]', NULL) AS ancestors,
    (doc ->> 'iam_policy') IS NOT NULL AS has_iam_policy,
    line AS raw_data,
    source_file,
    landed_at AS ingested_at
FROM assets
WHERE doc IS NOT NULL
