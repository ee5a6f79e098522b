-- User, source, method and action of the Linux auth messages.
-- uses: linux_host_ingest
SELECT
    event_time,
    hostname,
    coalesce(
        nullif(regexp_extract(message, '(?:Accepted|Failed)\s+\S+\s+for\s+(\S+)', 1), ''),
        nullif(regexp_extract(message, 'Postponed\s+\S+\s+for\s+(\S+)', 1), ''),
        nullif(regexp_extract(message, 'of user (\S+)\.', 1), ''),
        nullif(regexp_extract(message, 'sudo:\s+(\S+)\s+:', 1), ''),
        nullif(regexp_extract(message, 'acct=(\S+)', 1), ''),
        nullif(regexp_extract(message, 'Invalid user (\S+)', 1), ''),
        actor_name) AS user_name,
    nullif(regexp_extract(message, 'from\s+(\d+\.\d+\.\d+\.\d+)', 1), '') AS source_ip,
    CASE
        WHEN message LIKE '%publickey%' THEN 'ssh_publickey'
        WHEN message LIKE '%password%' THEN 'ssh_password'
        WHEN message ILIKE '%sudo%' THEN 'sudo'
        WHEN message ILIKE '%su[%' OR message ILIKE '%su:%' THEN 'su'
        ELSE 'unknown'
    END AS auth_method,
    CASE
        WHEN regexp_matches(lower(message), 'accepted|session opened|new session') THEN 'login'
        WHEN regexp_matches(lower(message), 'session closed|logged out|removed session') THEN 'logout'
        WHEN regexp_matches(lower(message), 'sudo|su\[|su:') THEN 'escalation'
        WHEN regexp_matches(lower(message), 'failed|invalid user') THEN 'failed_login'
        ELSE 'unknown'
    END AS action,
    status_id,
    message
FROM linux_host_ingest
WHERE source_type = 'auth'
    AND NOT regexp_matches(message, '-- No entries --|Session \d+ logged out|Removed session \d+')
