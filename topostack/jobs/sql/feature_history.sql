WITH valid AS (
    SELECT DISTINCT * FROM feature_changes
    WHERE change_type IN ('insert', 'update', 'delete')
      AND changed_at IS NOT NULL AND layer IS NOT NULL AND identificatie_lokaalid IS NOT NULL
), periods AS (
    SELECT *, lead(changed_at) OVER own AS valid_to, lead(change_type) OVER own AS next_type
    FROM valid
    WINDOW own AS (PARTITION BY layer, identificatie_lokaalid ORDER BY changed_at, change_id)
)
SELECT change_id, layer, identificatie_lokaalid,
       (row_number() OVER (PARTITION BY layer, identificatie_lokaalid ORDER BY changed_at))::INT AS version_no,
       changed_at AS valid_from, valid_to, relatievehoogteligging AS lvl,
       next_type IS NOT DISTINCT FROM 'delete' AS ended_by_delete
FROM periods
WHERE change_type <> 'delete' AND valid_to IS DISTINCT FROM changed_at
