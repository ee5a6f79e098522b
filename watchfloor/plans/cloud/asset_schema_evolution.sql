-- The top-level fields of the asset exports, and when each came.
-- uses: gcp_asset_ingest
WITH filled AS (
    SELECT DISTINCT line_id, ingested_at, field.key AS field_name
    FROM gcp_asset_ingest, json_each(raw_data) AS field
    WHERE field.type <> 'NULL'
)
SELECT
    field_name,
    field_name NOT IN ('name', 'asset_type', 'resource', 'iam_policy', 'ancestors', 'update_time') AS is_new,
    count(*) AS line_count,
    (SELECT count(*) FROM gcp_asset_ingest) - count(*) AS missing_count,
    min(ingested_at) AS first_landed_at,
    max(ingested_at) AS last_landed_at
FROM filled
GROUP BY field_name
