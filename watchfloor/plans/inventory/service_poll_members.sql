-- The polls that each folded entry stands for.
-- uses: instance_timeline, service_poll_collapse
SELECT
    account_id, instance_id, folded.entry_number AS group_entry_number,
    poll.entry_number, poll.event_time, poll.operation, poll.actor, is_failure
FROM service_poll_collapse AS folded JOIN instance_timeline AS poll USING (account_id, instance_id)
WHERE event_count > 1 AND poll.entry_number - folded.entry_number BETWEEN 0 AND event_count - 1
