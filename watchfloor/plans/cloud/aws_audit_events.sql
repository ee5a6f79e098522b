-- The single events of the readable AWS audit files, as JSON.
WITH files AS (
    SELECT file_id, if(json_type(try_cast(body AS json)) = 'OBJECT', try_cast(body AS json), NULL) AS doc
    FROM aws_audit_files
), lists AS (
    SELECT file_id, if(json_type(doc, '$.Records') = 'ARRAY', doc -> '$.Records[*]', [doc]) AS events
    FROM files
    WHERE doc IS NOT NULL
)
SELECT file_id, generate_subscripts(events, 1)::integer AS seq, unnest(events) AS event
FROM lists
