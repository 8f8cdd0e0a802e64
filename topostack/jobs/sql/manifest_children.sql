WITH cuts AS (
    SELECT *, unnest([n FOR n IN range(length(object_name) + 1) IF n = 0 OR object_name[n] = '/']) AS cut
    FROM store_objects
), entries AS (
    SELECT *, left(object_name, cut) AS folder,
           folder || regexp_extract(substr(object_name, cut + 1), '^[^/]*/?') AS entry
    FROM cuts
)
SELECT container, folder, entry, ends_with(entry, '/') AS is_folder, count(*) AS n_objects,
       sum(size_bytes)::BIGINT AS total_bytes, max(last_modified) AS last_modified
FROM entries
GROUP BY ALL
