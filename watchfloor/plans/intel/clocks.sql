-- Two clocks a week apart.
FROM (VALUES (1, TIMESTAMPTZ '2026-03-25 00:00:00+00'), (2, TIMESTAMPTZ '2026-04-01 00:00:00+00'))
    AS clocks (version, clock)
