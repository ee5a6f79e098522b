-- The instance timelines with each run of service polls as one entry.
-- uses: instance_timeline
WITH marked AS (
    SELECT *, origin = 'service' AND is_read_only AS is_poll FROM instance_timeline
), islands AS (
    SELECT *, entry_number - if(
        is_poll, row_number() OVER (PARTITION BY account_id, instance_id, is_poll ORDER BY entry_number), 0) AS island
    FROM marked
)
SELECT
    account_id,
    instance_id,
    min(entry_number) AS entry_number,
    if(count(*) = 1, any_value(entry_type), 'service_poll_group') AS entry_type,
    if(count(*) = 1, any_value(operation), count(*) || ' AWS service polls') AS operation,
    if(count(*) = 1, any_value(actor), 'AWS Services') AS actor,
    arg_min(islands.event_time, islands.entry_number) AS event_time,
    if(count(*) = 1, NULL, arg_max(islands.event_time, islands.entry_number)) AS end_time,
    count(*) AS event_count
FROM islands
GROUP BY account_id, instance_id, is_poll, island
