-- Each ssh command with its login and the end of that session.
-- uses: ssh_commands, host_timeline, host_addresses
WITH considered AS (
    SELECT command.*, seen.event_id AS seen_id, seen.event_time AS seen_at, seen.hostname AS target_host,
        seen.user_name AS seen_user, action
    FROM ssh_commands AS command
    JOIN host_addresses AS origin USING (hostname)
    JOIN host_timeline AS seen ON event_category = 'authentication' AND source_ip = origin.ip
    WHERE seen.hostname = target
        OR EXISTS (FROM host_addresses AS held WHERE held.hostname = seen.hostname AND held.ip = target)
), sessions AS (
    SELECT *, (
        SELECT min(seen_at) FROM considered AS later
        WHERE later.event_id = login.event_id AND later.target_host = login.target_host
            AND later.action = 'logout' AND later.seen_at > login.seen_at) AS logout_at
    FROM (
        FROM considered
        WHERE action = 'login' AND seen_at <= event_time
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seen_at DESC, seen_id) = 1
    ) AS login
)
SELECT
    event_id, hostname, target,
    event_time AS command_time,
    target_host,
    coalesce(seen_user, ssh_user, 'unknown') AS session_user,
    seen_at AS session_start,
    coalesce(logout_at, TIMESTAMPTZ '2026-04-01 00:00:00+00') AS session_end,
    logout_at IS NOT NULL AS is_closed
FROM sessions
