-- Each user's activity on a host, cut at pauses of more than 30 minutes.
-- uses: host_timeline
WITH paused AS (
    SELECT *, (event_time > lag(event_time) OVER by_user + INTERVAL 30 MINUTE) IS TRUE AS follows_pause
    FROM host_timeline
    WHERE event_category IN ('authentication', 'process_execution') AND user_name IS NOT NULL
    WINDOW by_user AS (PARTITION BY hostname, user_name ORDER BY entry_number)
), in_sessions AS (
    SELECT *, sum(follows_pause::integer) OVER (PARTITION BY hostname, user_name ORDER BY entry_number) AS pauses
    FROM paused
)
SELECT
    hostname,
    user_name,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (action = 'login') AS logins,
    count(*) FILTER (action = 'escalation') AS escalations,
    count(*) FILTER (action = 'executed') AS commands
FROM in_sessions
GROUP BY hostname, user_name, pauses
