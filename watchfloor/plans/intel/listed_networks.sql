-- The valid values in the feeds as bit prefixes, with their normal form.
-- uses: feed_ingest, address_bits
WITH measured AS (
    SELECT DISTINCT
        raw_value,
        len(bits) AS width,
        if(contains(raw_value, '/'),
            try_cast(regexp_extract(raw_value, '^[^/]*/(\d+)$', 1) AS integer), width)::integer AS prefix_length,
        left(bits, prefix_length) AS prefix
    FROM feed_ingest JOIN address_bits ON address = split_part(raw_value, '/', 1)
), words AS (
    SELECT *, [('0b' || word)::integer FOR word IN regexp_extract_all(rpad(prefix, width::integer, '0'), '.{16}')] AS w
    FROM measured
    WHERE prefix_length <= width
), fenced AS (
    SELECT *, ':' || array_to_string([printf('%x', word) FOR word IN w], ':') || ':' AS groups FROM words
), with_run AS (
    SELECT *, [run FOR run IN [':' || repeat('0:', n) FOR n IN range(8, 1, -1)] IF contains(groups, run)][1] AS zeros
    FROM fenced
)
SELECT
    raw_value, width, prefix_length, prefix,
    if(width = 32,
        concat_ws('.', w[1] // 256, w[1] % 256, w[2] // 256, w[2] % 256),
        replace(trim(coalesce(regexp_replace(groups, zeros, '_'), groups), ':'), '_', '::')) AS first_address,
    first_address || '/' || prefix_length AS network_address
FROM with_run
