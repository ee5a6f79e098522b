-- The calls to the compute service, with their tool and the ids they name.
-- uses: aws_audit_ingest, aws_audit_events
SELECT
    file_id, seq, account_id, event_time, operation, actor_name, status,
    CASE
        WHEN user_agent LIKE '%Terraform%' THEN 'iac'
        WHEN user_agent LIKE '%console.aws.example%' THEN 'console'
        WHEN user_agent LIKE '%aws-cli%' THEN 'cli'
        WHEN user_agent LIKE '%boto3%' OR user_agent LIKE '%aws-sdk%' THEN 'sdk'
        WHEN user_agent LIKE '%.aws.example' THEN 'service'
        ELSE 'unknown'
    END AS origin,
    regexp_matches(operation, '^(Describe|Get|List)') IS TRUE AS is_read_only,
    list_sort(list_distinct([id ->> '$' FOR id IN flatten([
        [event -> '$.requestParameters.instanceId'],
        event -> '$.requestParameters.instancesSet.items[*].instanceId',
        event -> '$.responseElements.instancesSet.items[*].instanceId',
        event -> '$.requestParameters.resourcesSet.items[*].resourceId'])
        IF json_type(id) = 'VARCHAR' AND (id ->> '$') <> ''])) AS referenced_ids
FROM aws_audit_ingest JOIN aws_audit_events USING (file_id, seq)
WHERE service = 'ec2.aws.example'
