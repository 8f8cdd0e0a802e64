SELECT spec_name, dataset, run_order, object_name, size_bytes
FROM source_specs s JOIN store_objects o
    ON o.container = s.container AND starts_with(object_name, source_path)
    AND content_type <> 'application/directory' AND ends_with(object_name, suffix)
    AND len([f FOR f IN filters IF contains(object_name, f)]) > 0
