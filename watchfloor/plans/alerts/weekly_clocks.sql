-- Four runs a week apart.
SELECT version, TIMESTAMPTZ '2026-03-04 00:00:00+00' + to_hours(168 * version) AS clock
FROM range(1, 5) AS runs (version)
