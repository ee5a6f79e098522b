-- The fixed parts of each alert's message; the text of its payload is left to the JSON writer.
-- uses: network_alerts
SELECT
    alert_id,
    severity,
    alert_type,
    left(severity || ': ' || left(title, 90), 100) AS subject,
    (SELECT list(key ORDER BY key) FROM json_each(to_json(alert)) WHERE type <> 'NULL') AS payload_keys
FROM network_alerts AS alert
