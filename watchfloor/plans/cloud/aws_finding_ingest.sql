-- Every exported version of the AWS findings.
WITH findings AS (
    SELECT
        line_id,
        if(json_type(try_cast(line AS json)) = 'OBJECT', try_cast(line AS json), NULL) AS doc,
        try_cast((doc -> 'severity')::varchar AS double) AS score
    FROM finding_lines
    WHERE cloud = 'aws' AND ends_with(source_file, '.jsonl.gz')
)
SELECT
    line_id,
    doc ->> 'id' AS finding_uid,
    try_cast(regexp_extract(doc ->> 'updatedAt',
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz) AS event_time,
    try_cast(regexp_extract(doc ->> 'createdAt',
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz) AS created_time,
    2004 AS class_uid,
    200401::bigint AS type_uid,
    CASE WHEN score = 0 THEN 0 WHEN score < 4 THEN 2 WHEN score < 7 THEN 3 WHEN score < 9 THEN 4 ELSE 5 END
        AS severity_id,
    ['Unknown', NULL, 'Low', 'Medium', 'High', 'Critical'][severity_id + 1] AS severity,
    doc ->> 'type' AS finding_type,
    doc ->> 'title' AS title,
    doc ->> 'description' AS description,
    doc ->> '$.resource.resourceType' AS resource_type,
    try_cast(regexp_extract(doc ->> '$.service.count', '^[+-]?\d+$') AS bigint) AS service_count,
    doc ->> 'accountId' AS account_id,
    doc ->> 'region' AS region
FROM findings
WHERE doc IS NOT NULL
