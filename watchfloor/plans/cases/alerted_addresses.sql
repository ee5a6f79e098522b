-- The listed addresses that recent flows have met.
-- uses: all_flow_matches
SELECT address, count(DISTINCT alert_id) AS alert_count, max(confidence_score) AS confidence_score
FROM all_flow_matches
WHERE version = 2 AND in_lookback
GROUP BY address
