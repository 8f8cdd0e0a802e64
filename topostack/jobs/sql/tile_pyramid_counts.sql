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
), zoomed AS (
    SELECT *, unnest([125, 250, 500, 1000, 2000, 4000, 8000]) AS side_m FROM shapes WHERE usable
)
SELECT dataset, side_m, tile_x, tile_y, count(*) AS n_features, count(DISTINCT layer) AS n_layers,
       sum(len(xs))::BIGINT AS n_vertices
FROM zoomed,
     generate_series(floor(list_min(xs) / side_m)::BIGINT, floor(list_max(xs) / side_m)::BIGINT) x(tile_x),
     generate_series(floor(list_min(ys) / side_m)::BIGINT, floor(list_max(ys) / side_m)::BIGINT) y(tile_y)
GROUP BY ALL
