WITH valid AS (
    SELECT DISTINCT * FROM feature_changes
    WHERE change_type IN ('insert', 'update', 'delete')
      AND changed_at IS NOT NULL AND layer IS NOT NULL AND identificatie_lokaalid IS NOT NULL
), latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY layer, identificatie_lokaalid ORDER BY changed_at DESC, change_id DESC) = 1
), at_start AS (
    SELECT DISTINCT layer, identificatie_lokaalid, relatievehoogteligging AS lvl
    FROM detail_features WHERE identificatie_lokaalid IS NOT NULL AND lvl IS NOT NULL
), at_end AS (
    SELECT * FROM at_start ANTI JOIN latest USING (layer, identificatie_lokaalid)
    UNION ALL
    SELECT layer, identificatie_lokaalid, relatievehoogteligging AS lvl
    FROM latest WHERE change_type <> 'delete' AND lvl IS NOT NULL
)
SELECT layer, lvl, count(s.lvl) AS n_start, count(e.lvl) AS n_end,
       count(*) - count(s.lvl) AS n_entered, count(*) - count(e.lvl) AS n_left
FROM at_start s FULL JOIN at_end e USING (layer, identificatie_lokaalid, lvl)
GROUP BY 1, 2
