-- The entries of the three threat lists.
WITH content AS (
    SELECT * REPLACE (regexp_replace(line, '^\s+|\s+$', '', 'g') AS line)
    FROM feed_lines
    WHERE regexp_matches(line, '^\s*[^\s#]')
), csv AS (
    SELECT *, [
        nullif(replace(regexp_replace(regexp_replace(field, '^\s*"(.*)"\s*$', '\1'), '^\s+|\s+$', '', 'g'), '""', '"'), '')
        FOR field IN regexp_extract_all(line || ',', '(\s*"(?:[^"]|"")*"\s*|[^,]*),', 1)] AS fields
    FROM content
    WHERE feed_name = 'c2_tracker'
), headed AS (
    SELECT *, first(fields) OVER file AS header
    FROM csv
    WINDOW file AS (PARTITION BY source_file ORDER BY line_id)
    QUALIFY row_number() OVER file > 1
), entries AS (
    SELECT
        line_id, feed_name, fetched_at,
        coalesce(fields[list_position(header, 'dst_ip')], fields[list_position(header, 'ip_address')]) AS raw_value,
        fields[list_position(header, 'dst_port')] AS port,
        fields[list_position(header, 'c2_status')] AS c2_status,
        fields[list_position(header, 'malware')] AS malware
    FROM headed
    UNION ALL BY NAME
    SELECT line_id, feed_name, fetched_at, line AS raw_value
    FROM content
    WHERE feed_name = 'compromised_hosts'
    UNION ALL BY NAME
    SELECT
        line_id, feed_name, fetched_at,
        regexp_replace(split_part(line, chr(9), 1), '\s+$', '') AS raw_value,
        nullif(regexp_replace(split_part(line, chr(9), 2), '^\s+|\s+$', '', 'g'), '') AS score
    FROM content
    WHERE feed_name = 'reputation_list' AND contains(line, chr(9))
)
SELECT
    line_id, feed_name, fetched_at, raw_value,
    if(feed_name = 'compromised_hosts' AND contains(raw_value, '/'), 'cidr4', 'ipv4') AS type_hint,
    port, c2_status, malware, score
FROM entries
WHERE raw_value IS NOT NULL
