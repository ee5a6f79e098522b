-- Every valid address in feeds, flows and logins as a text of 32 or 128 binary digits.
-- uses: feed_ingest, flows_unified, host_authentications, private_networks
WITH texts AS (
    SELECT split_part(raw_value, '/', 1) AS address FROM feed_ingest
    UNION SELECT unnest([src_ip, dst_ip]) FROM flows_unified
    UNION SELECT source_ip FROM host_authentications
    UNION SELECT address FROM private_networks
), halves AS (
    -- A piece that is neither a group nor a dotted quad becomes '?'.
    SELECT address, [
        if(half = '', '', array_to_string([
            CASE
                WHEN regexp_full_match(piece, '[0-9a-fA-F]{1,4}')
                    THEN lpad(bin(try_cast('0x' || piece AS integer)), 16, '0')
                WHEN regexp_full_match(piece || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
                    THEN array_to_string(
                        [lpad(bin(try_cast(octet AS integer)), 8, '0') FOR octet IN string_split(piece, '.')], '')
                ELSE '?'
            END FOR piece IN string_split(half, ':')], ''))
        FOR half IN string_split(address, '::')] AS sides
    FROM texts
    WHERE NOT regexp_matches(address, '\..*:')
), filled AS (
    SELECT address, CASE
        WHEN len(sides) = 1 THEN sides[1]
        WHEN len(sides) = 2 AND len(sides[1] || sides[2]) < 128
            THEN sides[1] || repeat('0', 128 - len(sides[1] || sides[2])) || sides[2]
        END AS bits
    FROM halves
)
SELECT address, bits
FROM filled
WHERE NOT contains(bits, '?') AND len(bits) = if(contains(address, ':'), 128, 32)
