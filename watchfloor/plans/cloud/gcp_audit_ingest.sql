-- GCP audit entries, classified.
WITH entries AS (
    SELECT
        line_id,
        if(json_type(try_cast(line AS json)) = 'OBJECT', try_cast(line AS json), NULL) AS entry,
        coalesce(entry ->> '$.protoPayload.methodName', '') AS operation,
        lower(string_split(operation, '.')[-1]) AS verb,
        lower(entry ->> 'severity') AS level,
        string_split(entry ->> '$.protoPayload.resourceName', '/') AS pieces
    FROM gcp_audit_lines
)
SELECT
    line_id,
    coalesce(
        try_cast(regexp_extract(entry ->> 'timestamp',
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz),
        try_cast(regexp_extract(entry ->> 'receiveTimestamp',
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz)) AS event_time,
    CASE
        WHEN regexp_matches(operation, 'LoginProfile|google\.login\.LoginService|google\.cloud\.identitytoolkit'
            || '|Generate(Access|Id)Token|Sign(Jwt|Blob)') THEN 3002
        WHEN regexp_matches(operation, 'SetIamPolicy|google\.iam\.admin\.v1\.(Create|Update|Delete|Undelete)Role'
            || '|(Create|Delete|Update|Disable|Enable)ServiceAccount|UploadServiceAccountKey') THEN 3001
        ELSE 6003
    END AS class_uid,
    CASE
        WHEN regexp_matches(verb, 'insert|create') THEN 1
        WHEN regexp_matches(verb, 'get|list') THEN 2
        WHEN regexp_matches(verb, 'update|patch|set') THEN 3
        WHEN regexp_matches(verb, 'delete|remove') THEN 4
        ELSE 0
    END AS activity_id,
    CASE
        WHEN level IN ('debug', 'info', 'notice') THEN 1
        WHEN level = 'warning' THEN 3
        WHEN level = 'error' THEN 4
        WHEN level IN ('critical', 'alert') THEN 5
        WHEN level = 'emergency' THEN 6
        ELSE 0
    END AS severity_id,
    if(try_cast(regexp_extract(entry ->> '$.protoPayload.status.code', '^[+-]?\d+$') AS bigint) <> 0,
        'Failure', 'Success') AS status,
    operation,
    entry ->> '$.protoPayload.authenticationInfo.principalEmail' AS actor_name,
    if(contains(actor_name, 'gserviceaccount.'), 'ServiceAccount', 'User') AS actor_type,
    coalesce(entry ->> '$.resource.labels.location', entry ->> '$.resource.labels.zone', 'global') AS region,
    coalesce(entry ->> '$.resource.labels.project_id', 'unknown') AS account_id,
    pieces[-2] AS resource_type,
    pieces[-1] AS resource_name
FROM entries
WHERE entry IS NOT NULL
