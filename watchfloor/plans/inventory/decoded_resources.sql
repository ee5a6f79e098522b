-- The latest states with their configuration and tags as JSON, where readable.
-- uses: resource_latest_state
SELECT
    *,
    if(json_type(try_cast(configuration AS json)) = 'OBJECT', try_cast(configuration AS json), NULL) AS config,
    if(json_type(try_cast(tags AS json)) = 'OBJECT', try_cast(tags AS json), NULL) AS tag_object
FROM resource_latest_state
