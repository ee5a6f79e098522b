-- The agent events with their time and their Windows event code.
SELECT
    *,
    to_timestamp(if(event_epoch >= 0 AND event_epoch < 253402300800, floor(event_epoch), NULL)) AS event_time,
    try_cast(regexp_extract(raw_text, 'EventCode=(\d+)', 1) AS integer) AS event_code
FROM host_events
