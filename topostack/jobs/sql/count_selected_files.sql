SELECT spec_name, dataset, count(object_name) AS n_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM source_specs s LEFT JOIN store_objects o
    ON o.container = s.container AND starts_with(object_name, source_path)
    AND content_type <> 'application/directory' AND ends_with(object_name, suffix)
    AND len([f FOR f IN filters IF contains(object_name, f)]) > 0
GROUP BY ALL
