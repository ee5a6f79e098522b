-- One notification per alert, whichever run sent it. Flows that land after the clock count too.
-- uses: all_flow_matches
SELECT
    alert_id,
    severity,
    left(severity || ': ' || left(concat(
        'Threat Intel Network Hit: ', ioc_value, ' (' || malware_family || ')', ' [', feed_name, ']'), 90), 100)
        AS subject,
    instance_uid,
    ioc_value AS observable_value,
    feed_name AS detection_source,
    count(*) AS final_flow_count
FROM all_flow_matches
WHERE version = 2 AND landed_at >= clock - INTERVAL 720 HOUR
GROUP BY ALL
