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
), definitions AS (
    SELECT workbook, row_no, lower(schema_name) AS dataset, table_name AS layer,
           category || '_' || geotype AS family,
           [regexp_replace(a, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR a IN split(attrs, ',')] AS attributes
    FROM view_sheet
    WHERE row_no > 1 AND schema_name || table_name || category || geotype || attrs IS NOT NULL
), drawn AS (
    SELECT dataset, layer, count(DISTINCT family) FILTER (workbook = 'current') AS n_families
    FROM layer_columns LEFT JOIN definitions USING (dataset, layer)
    GROUP BY ALL
)
SELECT dataset, layer, count(feature_id) AS n_rows,
       count(*) FILTER (NOT usable) AS n_without_geometry, n_families,
       count(feature_id) FILTER (n_families = 0 OR NOT usable OR lvl IS NULL) AS n_undrawn
FROM drawn LEFT JOIN shapes USING (dataset, layer)
GROUP BY dataset, layer, n_families
