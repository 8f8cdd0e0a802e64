WITH definitions AS (
    SELECT workbook, row_no, lower(schema_name) AS dataset, table_name AS layer,
           category || '_' || geotype AS family,
           [regexp_replace(a, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR a IN split(attrs, ',')] AS attributes
    FROM view_sheet
    WHERE row_no > 1 AND schema_name || table_name || category || geotype || attrs IS NOT NULL
), branches AS (
    SELECT *, [a FOR a IN attributes IF a <> 'geometrie'] AS projected
    FROM definitions SEMI JOIN layer_columns USING (dataset, layer)
)
SELECT d.family, count(DISTINCT b.row_no)::INT AS n_branches,
       min(relatievehoogteligging) AS min_level, max(relatievehoogteligging) AS max_level,
       coalesce(max_level::BIGINT - min_level + 1, 0) AS n_views,
       n_views - count(DISTINCT relatievehoogteligging) AS n_empty_views,
       replace(d.family || min_level, '-', '_') AS first_view,
       replace(d.family || max_level, '-', '_') AS last_view
FROM definitions d
LEFT JOIN branches b USING (workbook, row_no)
LEFT JOIN detail_features f ON f.layer = b.layer
WHERE workbook = 'current' AND d.dataset = 'bgt'
GROUP BY d.family
