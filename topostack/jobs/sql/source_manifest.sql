WITH listed AS (
    SELECT *, split_part(object_name, '/', -1) AS base
    FROM source_specs JOIN store_objects USING (container)
    WHERE starts_with(object_name, source_path)
)
SELECT spec_name, object_name, regexp_replace(base, '\.[^.]*$', '') AS stem,
       CASE WHEN contains(base, '.') THEN split_part(base, '.', -1) END AS extension,
       size_bytes, last_modified,
       CASE WHEN content_type = 'application/directory' THEN 'directory'
            WHEN len([f FOR f IN filters IF contains(object_name, f)]) = 0 THEN 'no_pattern'
            WHEN NOT ends_with(object_name, suffix) THEN 'wrong_suffix'
            ELSE 'selected' END AS verdict
FROM listed
