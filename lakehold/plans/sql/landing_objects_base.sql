-- Objects of the landing listing with their zone, name and path without a trailing '/'.
WITH objects AS (
    SELECT *, regexp_replace(path, '/$', '') AS bare_path,
           regexp_extract(regexp_replace(path, '/$', ''), '^(.*/)', 1) AS zone,
           regexp_extract(regexp_replace(path, '/$', ''), '([^/]*)$', 1) AS name
    FROM landing_objects
)
