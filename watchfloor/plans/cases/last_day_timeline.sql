-- The host timeline within the window of the investigations.
-- uses: host_timeline
SELECT *
FROM host_timeline
WHERE event_time BETWEEN TIMESTAMPTZ '2026-03-31 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
