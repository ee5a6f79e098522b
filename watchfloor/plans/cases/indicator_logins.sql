-- The authentications from listed addresses, per host and address.
-- uses: host_timeline, listed_addresses
WITH listed AS (
    SELECT
        address AS source_ip,
        list_sort(list(DISTINCT feed_name)) AS feeds,
        max(confidence_score) AS confidence_score
    FROM listed_addresses
    WHERE version = 2
    GROUP BY address
)
SELECT
    hostname,
    source_ip,
    count(*) AS event_count,
    count(*) FILTER (action = 'login') AS logins,
    count(*) FILTER (action = 'failed_login') AS failed_logins,
    min(event_time) FILTER (action = 'login') AS first_login,
    list_sort(list_distinct(list(if(action = 'login', user_name, NULL)))) AS login_users,
    feeds,
    confidence_score
FROM host_timeline JOIN listed USING (source_ip)
WHERE event_category = 'authentication'
GROUP BY ALL
