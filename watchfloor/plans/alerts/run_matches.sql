-- The matches of each clock, and whether it is the first with active indicators after the flow landed.
-- uses: all_flow_matches, indicator_versions
SELECT *, clock = (
    SELECT min(run.clock) FROM (SELECT DISTINCT clock FROM indicator_versions WHERE expires_at > clock) AS run
    WHERE run.clock >= match.landed_at) AS is_new
FROM all_flow_matches AS match
WHERE landed_at <= clock
