-- The latest 48 active hours between each alerted instance and its indicator's address.
-- uses: network_alerts, flows_unified
WITH hourly AS (
    SELECT
        instance_uid,
        dst_ip AS observable_value,
        to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
        count(*) AS flow_count,
        sum(bytes)::bigint AS bytes,
        sum(packets)::bigint AS packets,
        list_sort(list_distinct(list(src_port))) AS src_ports,
        list_sort(list_distinct(list(dst_port))) AS dst_ports,
        first(action ORDER BY event_time, source_id) AS action
    FROM flows_unified AS flow
    SEMI JOIN network_alerts AS alert
        ON flow.instance_uid = alert.instance_uid AND flow.dst_ip = alert.observable_value
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM hourly
QUALIFY row_number() OVER (PARTITION BY instance_uid, observable_value ORDER BY hour_start DESC) <= 48
