-- Azure activity log events, classified.
WITH files AS (
    SELECT file_id, if(json_type(try_cast(body AS json)) = 'OBJECT', try_cast(body AS json), NULL) AS doc
    FROM azure_activity_files
), lists AS (
    SELECT file_id, CASE
        WHEN json_type(doc, '$.records') = 'ARRAY' THEN doc -> '$.records[*]'
        WHEN json_type(doc, '$.Records') = 'ARRAY' THEN doc -> '$.Records[*]'
        ELSE [doc] END AS events
    FROM files
    WHERE doc IS NOT NULL
), single AS (
    SELECT file_id, generate_subscripts(events, 1)::integer AS seq, unnest(events) AS event FROM lists
), split AS (
    SELECT *, event ->> 'operationName' AS operation, string_split(event ->> 'resourceId', '/') AS pieces
    FROM single
)
SELECT
    file_id,
    seq,
    coalesce(
        try_cast(regexp_extract(event ->> 'time',
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz),
        try_cast(regexp_extract(event ->> 'eventTimestamp',
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz)) AS event_time,
    CASE
        WHEN operation ILIKE '%sign%' OR (event ->> 'category') IN (
            'SignInLogs', 'NonInteractiveUserSignInLogs', 'ServicePrincipalSignInLogs',
            'ManagedIdentitySignInLogs') THEN 3002
        WHEN operation ILIKE 'Microsoft.Authorization/roleDefinitions/%'
            OR operation ILIKE 'Microsoft.Authorization/elevateAccess/%' THEN 3001
        ELSE 6003
    END AS class_uid,
    CASE lower(string_split(operation, '/')[-1])
        WHEN 'write' THEN 1 WHEN 'read' THEN 2 WHEN 'action' THEN 3 WHEN 'delete' THEN 4 ELSE 0
    END AS activity_id,
    CASE lower(event ->> 'level')
        WHEN 'informational' THEN 1 WHEN 'warning' THEN 3 WHEN 'error' THEN 4 WHEN 'critical' THEN 5 ELSE 0
    END AS severity_id,
    CASE
        WHEN lower(event ->> 'resultType') IN ('success', 'start', 'accept') THEN 'Success'
        WHEN lower(event ->> 'resultType') = 'failure' THEN 'Failure'
        ELSE event ->> 'resultType'
    END AS status,
    operation,
    coalesce(
        event ->> 'caller',
        event ->> '$.identity.claims."http://schemas.example/identity/claims/name"',
        event ->> 'callerIpAddress') AS actor_name,
    coalesce(event ->> 'location', event ->> '$.properties.resourceLocation', 'global') AS region,
    coalesce(pieces[3], 'unknown') AS account_id,
    pieces[5] AS resource_group,
    pieces[9] AS resource_name
FROM split
