-- The users that each trigger user leads to in at most ten steps.
-- uses: investigation_triggers, silver_host_rows
WITH RECURSIVE last_day AS (
    SELECT *
    FROM silver_host_rows
    WHERE user_name <> ''
        AND event_time BETWEEN TIMESTAMPTZ '2026-03-31 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
), steps AS (
    SELECT hostname, NULL::varchar AS actor, lower(message) AS message, user_name AS next_user
    FROM last_day
    WHERE silver_table = 'host_authentications' AND action = 'escalation'
    UNION
    SELECT hostname, user_name, NULL, if(
        regexp_matches(lower(command_line), '^sudo\s'),
        'root',
        coalesce([token FOR token IN regexp_extract_all(command_line, '\S+')[2:] IF token[1] <> '-'][1], 'root'))
    FROM last_day
    WHERE regexp_matches(lower(command_line), '^(sudo|su)\s')
), walks (investigation_id, hostname, user_name, hops) AS (
    SELECT investigation_id, hostname, trigger_user, 0 FROM investigation_triggers WHERE trigger_user IS NOT NULL
    UNION
    SELECT investigation_id, hostname, next_user, hops + 1
    FROM walks JOIN steps USING (hostname)
    WHERE hops < 10
        AND (actor = user_name OR regexp_matches(message, '(^|\W)\Q' || lower(user_name) || '\E(\W|$)'))
), members AS (
    SELECT investigation_id, user_name, min(hops) AS hops FROM walks GROUP BY ALL
), chains AS (
    SELECT investigation_id, sha256(string_agg(user_name, ',' ORDER BY user_name)) AS identity_chain_id
    FROM members
    GROUP BY ALL
)
SELECT investigation_id, user_name, hops, identity_chain_id
FROM members JOIN chains USING (investigation_id)
