-- User and target of every ssh command, found by walking its tokens.
-- uses: host_timeline
WITH RECURSIVE walk (event_id, tokens) AS (
    SELECT event_id, regexp_extract_all(detail, '\S+')[2:]
    FROM host_timeline
    WHERE event_category = 'process_execution' AND starts_with(detail, 'ssh ')
    UNION ALL
    SELECT event_id, if(regexp_full_match(tokens[1], '-[ioplFJWbcDELRSemw]'), tokens[3:], tokens[2:])
    FROM walk
    WHERE starts_with(tokens[1], '-')
), destinations AS (
    SELECT event_id, string_split(tokens[1], '@') AS parts FROM walk WHERE NOT starts_with(tokens[1], '-')
)
SELECT
    event_id, hostname, user_name, event_time,
    nullif(array_to_string(parts[:-2], '@'), '') AS ssh_user,
    parts[-1] AS target
FROM destinations JOIN host_timeline USING (event_id)
WHERE parts[-1] <> ''
