-- The first authentication of each trigger address on each host.
-- uses: last_day_timeline, trigger_addresses
SELECT
    sha256(concat_ws('|', source_ip, hostname, strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S')))
        AS investigation_id,
    source_ip AS trigger_ip,
    hostname,
    event_time AS trigger_time,
    user_name AS trigger_user,
    count(*) OVER (PARTITION BY source_ip, hostname) AS trigger_events,
    row_number() OVER (PARTITION BY source_ip ORDER BY event_time, event_id) = 1 AS is_first
FROM last_day_timeline
WHERE event_category = 'authentication' AND source_ip IN (SELECT address FROM trigger_addresses)
QUALIFY row_number() OVER (PARTITION BY source_ip, hostname ORDER BY event_time, event_id) = 1
