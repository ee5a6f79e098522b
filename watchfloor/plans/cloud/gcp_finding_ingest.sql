-- Every exported version of the GCP findings.
WITH findings AS (
    SELECT
        line_id,
        if(json_type(try_cast(line AS json)) = 'OBJECT', try_cast(line AS json), NULL) AS doc,
        doc ->> '$.finding.state' AS state,
        try_cast(regexp_extract(doc ->> '$.finding.createTime',
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz) AS created_time
    FROM finding_lines
    WHERE cloud = 'gcp'
)
SELECT
    line_id,
    doc ->> '$.finding.name' AS finding_uid,
    coalesce(
        try_cast(regexp_extract(doc ->> '$.finding.eventTime',
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz),
        created_time) AS event_time,
    created_time,
    if(upper(state) = 'INACTIVE', 3, 1) AS activity_id,
    (200100 + activity_id)::bigint AS type_uid,
    if(upper(state) = 'ACTIVE', 1, 0) AS status_id,
    coalesce(state, 'Unknown') AS status,
    CASE lower(doc ->> '$.finding.severity')
        WHEN 'critical' THEN 5 WHEN 'high' THEN 4 WHEN 'medium' THEN 3 WHEN 'low' THEN 2 ELSE 0
    END AS severity_id,
    ['Unknown', NULL, 'Low', 'Medium', 'High', 'Critical'][severity_id + 1] AS severity,
    doc ->> '$.finding.category' AS title,
    doc ->> '$.finding.resourceName' AS resource_name,
    doc ->> '$.resource.type' AS resource_type,
    coalesce(string_split(doc ->> '$.resource.project', '/')[2], 'unknown') AS account_id,
    coalesce(doc ->> '$.resource.location', 'global') AS region
FROM findings
WHERE doc IS NOT NULL
