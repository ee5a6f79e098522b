-- The spread of the gaps between the outbound contacts of each series.
-- uses: aws_flow_ingest
WITH contacts AS (
    SELECT DISTINCT instance_uid, dst_ip, dst_port, event_time
    FROM aws_flow_ingest
    WHERE direction_id = 2
        AND instance_uid IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL AND event_time IS NOT NULL
), gaps AS (
    SELECT *, epoch(event_time) - lag(epoch(event_time)) OVER series AS gap
    FROM contacts
    WINDOW series AS (PARTITION BY instance_uid, dst_ip, dst_port ORDER BY event_time)
)
SELECT
    instance_uid, dst_ip, dst_port,
    count(*) AS contact_count,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    avg(gap) AS mean_gap,
    stddev_pop(gap) / mean_gap AS gap_variation,
    gap_variation <= 0.1 AS is_regular
FROM gaps
GROUP BY instance_uid, dst_ip, dst_port
HAVING count(*) > 5
