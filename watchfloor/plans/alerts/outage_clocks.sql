-- A run, the backfill after an outage, and the next run.
SELECT unnest([1, 2, 3]) AS version,
       unnest(['2026-03-11 00:00:00+00', '2026-03-29 00:00:00+00', '2026-04-01 00:00:00+00'])::timestamptz AS clock
