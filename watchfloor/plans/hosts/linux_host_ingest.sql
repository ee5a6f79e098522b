-- The Linux agent events, normalized.
-- uses: timed_host_events
SELECT
    source_type,
    event_time,
    hostname,
    if(source_type = 'auth', 3002, 6003) AS class_uid,
    CASE
        WHEN source_type = 'bash_history' THEN 1
        WHEN source_type = 'auth' AND regexp_matches(lower(raw_text), 'accepted|session opened') THEN 1
        WHEN source_type = 'auth'
            AND regexp_matches(lower(raw_text), 'failed|authentication failure|invalid user') THEN 2
        WHEN source_type = 'auditd' AND raw_text ILIKE '%success=yes%' THEN 1
        WHEN source_type = 'auditd' AND raw_text ILIKE '%success=no%' THEN 2
        ELSE 0
    END AS status_id,
    if(source_type = 'auditd', nullif(regexp_extract(raw_text, '\buid=(\S+)', 1), ''), user_name) AS actor_name,
    CASE
        WHEN source_type <> 'auditd' THEN NULL
        WHEN event.audit_type <> 'unknown' THEN event.audit_type
        WHEN regexp_matches(raw_text, 'type=(EXECVE|SYSCALL)') THEN 'process'
        WHEN regexp_matches(raw_text, 'type=(USER_AUTH|USER_LOGIN|CRED_ACQ)') THEN 'auth'
        WHEN regexp_matches(raw_text, 'type=(ADD_USER|DEL_USER|USER_ACCT)') THEN 'account'
        ELSE 'system'
    END AS audit_type,
    source_name,
    raw_text AS message
FROM timed_host_events AS event
WHERE source_type IN ('bash_history', 'auth', 'syslog', 'auditd')
