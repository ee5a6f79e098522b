-- The verdict on every feed entry, and its normal form.
-- uses: feed_ingest, listed_networks, private_prefixes
SELECT
    line_id, feed_name, fetched_at,
    CASE
        WHEN network.prefix IS NULL THEN 'invalid'
        WHEN EXISTS (
            FROM private_prefixes AS private
            WHERE private.width = network.width
                AND (starts_with(network.prefix, private.prefix) OR starts_with(private.prefix, network.prefix))
        ) THEN 'private'
        ELSE 'public'
    END AS verdict,
    if(contains(raw_value, '/'), network_address, first_address) AS ioc_value,
    network_address,
    prefix_length,
    CASE width WHEN 32 THEN 4 WHEN 128 THEN 6 END AS ip_version,
    prefix_length < width AS is_network_range
FROM feed_ingest LEFT JOIN listed_networks AS network USING (raw_value)
