-- AWS API calls, classified.
-- uses: aws_audit_events
SELECT
    file_id,
    seq,
    try_cast(regexp_extract(event ->> 'eventTime',
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-][\d:]+)$') AS timestamptz) AS event_time,
    CASE
        WHEN (event ->> 'eventName') IN (
            'ConsoleLogin', 'CheckMfa', 'SwitchRole', 'AssumeRole', 'AssumeRoleWithSAML',
            'AssumeRoleWithWebIdentity', 'GetSessionToken', 'GetFederationToken') THEN 3002
        WHEN regexp_full_match(event ->> 'eventName', concat_ws('|',
            '(Create|Delete|Update)(User|LoginProfile|AccessKey|Role|Group)',
            '(Create|Delete)(ServiceSpecificCredential|InstanceProfile|Policy|PolicyVersion|ServiceLinkedRole)',
            '(Attach|Detach|Put|Delete)(User|Role|Group)Policy',
            '(Enable|Deactivate|Resync)MFADevice',
            'UpdateAssumeRolePolicy|AddRoleToInstanceProfile|RemoveRoleFromInstanceProfile',
            'AddUserToGroup|RemoveUserFromGroup')) THEN 3001
        ELSE 6003
    END AS class_uid,
    CASE (event -> 'readOnly')::varchar WHEN 'true' THEN 2 WHEN 'false' THEN 1 ELSE 0 END AS activity_id,
    (class_uid * 100 + activity_id)::bigint AS type_uid,
    if((event ->> 'errorCode') IS NULL, 'Success', 'Failure') AS status,
    event ->> 'eventName' AS operation,
    event ->> 'eventSource' AS service,
    coalesce(event ->> '$.userIdentity.userName', event ->> '$.userIdentity.principalId') AS actor_name,
    nullif(regexp_extract(event ->> 'sourceIPAddress', '^\d+\.\d+\.\d+\.\d+$'), '') AS src_ip,
    if(src_ip IS NULL, event ->> 'sourceIPAddress', NULL) AS src_domain,
    event ->> 'userAgent' AS user_agent,
    event ->> 'awsRegion' AS region,
    event ->> 'recipientAccountId' AS account_id
FROM aws_audit_events
