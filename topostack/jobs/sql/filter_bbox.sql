WITH features AS (
    SELECT 'bgt' AS dataset, feature_id, layer, relatievehoogteligging AS lvl, geometrie FROM detail_features
    UNION ALL
    SELECT dataset, feature_id, layer, NULL, geom FROM overview_features
), texts AS (
    SELECT *, try(st_astext(st_geomfromwkb(geometrie))) AS wkt FROM features
), shapes AS (
    SELECT *, regexp_extract_all(wkt, '(-?\d[^ ,()]*) (-?\d[^ ,()]*)', 1)::DOUBLE[] AS xs,
           regexp_extract_all(wkt, '(-?\d[^ ,()]*) (-?\d[^ ,()]*)', 2)::DOUBLE[] AS ys,
           coalesce(len(xs) > 0 AND NOT regexp_matches(wkt, '(?i)nan|inf|collection'), false) AS usable
    FROM texts
)
SELECT dataset, feature_id, layer, list_min(xs) AS xmin, list_min(ys) AS ymin,
       list_max(xs) AS xmax, list_max(ys) AS ymax
FROM shapes
WHERE usable AND xmin <= 120100 AND xmax >= 118100 AND ymin <= 461500 AND ymax >= 460000
