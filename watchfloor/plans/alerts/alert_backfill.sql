-- The alerts sent around an outage. A backfill that has flows and indicators replaces the first run's counts.
-- uses: outage_clocks, flows_unified
WITH counted AS (
    FROM {run_matches with clocks = outage_clocks}
    WHERE if(version = 2, landed_at >= clock - INTERVAL 1440 HOUR, is_new)
), backfill AS (
    SELECT count(*) > 0 AS took_place
    FROM (SELECT DISTINCT clock FROM {indicator_versions with clocks = outage_clocks}
          WHERE version = 2 AND expires_at > clock)
    JOIN flows_unified ON landed_at BETWEEN clock - INTERVAL 1440 HOUR AND clock
), marked AS (
    SELECT *, version > 1 OR NOT (SELECT took_place FROM backfill) AS stays FROM counted
)
SELECT
    alert_id,
    min(version) AS sent_in_run,
    bool_or(stays) AS is_stored,
    nullif(count(*) FILTER (stays), 0) AS flow_count,
    (sum(bytes) FILTER (stays))::bigint AS total_bytes,
    min(event_time) FILTER (stays) AS first_seen_at,
    max(event_time) FILTER (stays) AS last_seen_at
FROM marked
GROUP BY alert_id
