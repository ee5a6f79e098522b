-- Shell history with its secrets masked.
-- uses: timed_host_events
SELECT
    hostname,
    event_time,
    raw_text
        .regexp_replace('(-{1,2}p(?:ass(?:word)?)?[\s=]+)\S+', '\1***REDACTED***', 'g')
        .regexp_replace('(dapi|sk-|AKIA|ghp_|gho_|Bearer\s+)\S+', '\1***REDACTED***', 'g')
        .regexp_replace('(export\s+\w*(?:SECRET|KEY|TOKEN|PASS|CRED|AUTH)\w*\s*=\s*).*', '\1***REDACTED***', 'gi')
        .regexp_replace('((?:mysql|postgres|mongodb|redis)://\w+:)\S+(@)', '\1***REDACTED***\2', 'g')
        .regexp_replace('(echo\s+[''"]?)[A-Za-z0-9+/]{40,}={0,2}', '\1***REDACTED_BASE64***', 'g') AS message,
    message IS DISTINCT FROM raw_text AS was_masked
FROM timed_host_events
WHERE source_type = 'bash_history'
