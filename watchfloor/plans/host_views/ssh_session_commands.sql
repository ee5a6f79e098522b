-- What was run on the target host during each ssh session.
-- uses: ssh_sessions, ssh_commands, typed_commands
SELECT
    visit.event_id AS ssh_event_id,
    command.event_id,
    visit.hostname,
    target_host,
    visit.session_user,
    event_time,
    command_line,
    command.event_id IN (SELECT event_id FROM ssh_commands) AS is_nested_ssh
FROM ssh_sessions AS visit
JOIN typed_commands AS command
    ON command.hostname = target_host AND event_time BETWEEN session_start AND session_end
WHERE user_name IS NULL OR user_name = visit.session_user
