-- The ends of all paths of at most ten logins, in time order, from an entered host.
-- uses: indicator_logins, host_timeline, host_addresses
WITH RECURSIVE moves AS (
    SELECT origin.hostname AS from_host, login.hostname AS to_host, event_time
    FROM host_timeline AS login JOIN host_addresses AS origin ON source_ip = ip
    WHERE event_category = 'authentication' AND action = 'login' AND origin.hostname <> login.hostname
), paths (hostname, arrival, hops) AS (
    SELECT hostname, min(first_login), 0 FROM indicator_logins WHERE first_login IS NOT NULL GROUP BY hostname
    UNION
    SELECT to_host, event_time, hops + 1
    FROM paths JOIN moves ON from_host = hostname AND event_time >= arrival
    WHERE hops < 10
)
SELECT hostname, min(arrival) AS reached_at, min(hops) AS hops
FROM paths
GROUP BY hostname
