WITH valid AS (
    SELECT DISTINCT * FROM feature_changes
    WHERE change_type IN ('insert', 'update', 'delete')
      AND changed_at IS NOT NULL AND layer IS NOT NULL AND identificatie_lokaalid IS NOT NULL
)
SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS change_date, layer,
       count(*) FILTER (change_type = 'insert') AS n_inserts,
       count(*) FILTER (change_type = 'update') AS n_updates,
       count(*) FILTER (change_type = 'delete') AS n_deletes,
       count(DISTINCT identificatie_lokaalid) AS n_objects,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM valid
GROUP BY ALL
