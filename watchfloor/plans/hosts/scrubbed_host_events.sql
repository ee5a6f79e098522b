-- The agent events without Windows noise, with their text cleaned and then masked.
-- uses: timed_host_events
WITH kept AS (
    SELECT *
    FROM timed_host_events
    WHERE NOT coalesce(source_name = 'Security' AND (
        event_code IN (4688, 4689) AND contains(raw_text, 'SplunkUniversalForwarder')
        OR event_code = 4703
            AND regexp_matches(raw_text, 'Security ID:\s*NT AUTHORITY.SYSTEM')
            AND regexp_matches(raw_text, array_to_string([
                'Se' || privilege || 'Privilege' FOR privilege IN [
                    'AssignPrimaryToken', 'IncreaseQuota', 'Security', 'TakeOwnership', 'LoadDriver',
                    'Systemtime', 'Backup', 'Restore', 'Shutdown', 'SystemEnvironment', 'Undock',
                    'ManageVolume']], '\s*'))), false)
)
SELECT
    *,
    regexp_replace(raw_text, 'This event is generated[\s\S]+', 'DESCRIPTION REMOVED') AS undescribed,
    regexp_replace(undescribed, '(Process\sCommand\sLine:)[\s\S]*', '\1 REMOVED') AS shortened,
    if(source_name = 'Security',
        regexp_replace(if(event_code IN (4624, 4688), shortened, raw_text), '[^\r\n]+[\r\n]+LogName', 'LogName'),
        raw_text) AS cleaned,
    cleaned
        .regexp_replace('(-{1,2}p(?:ass(?:word)?)?[\s=]+)\S+', '\1***REDACTED***', 'g')
        .regexp_replace('(dapi|sk-|AKIA|ghp_|gho_|Bearer\s+)\S+', '\1***REDACTED***', 'g')
        .regexp_replace('(export\s+\w*(?:SECRET|KEY|TOKEN|PASS|CRED|AUTH)\w*\s*=\s*).*', '\1***REDACTED***', 'gi')
        .regexp_replace('((?:mysql|postgres|mongodb|redis)://\w+:)\S+(@)', '\1***REDACTED***\2', 'g')
        .regexp_replace('(echo\s+[''"]?)[A-Za-z0-9+/]{40,}={0,2}', '\1***REDACTED_BASE64***', 'g') AS masked
FROM kept
