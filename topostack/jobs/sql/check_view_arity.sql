WITH definitions AS (
    SELECT workbook, row_no, lower(schema_name) AS dataset, table_name AS layer,
           category || '_' || geotype AS family,
           [regexp_replace(a, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR a IN split(attrs, ',')] AS attributes
    FROM view_sheet
    WHERE row_no > 1 AND schema_name || table_name || category || geotype || attrs IS NOT NULL
), branches AS (
    SELECT *, [a FOR a IN attributes IF a <> 'geometrie'] AS projected
    FROM definitions SEMI JOIN layer_columns USING (dataset, layer)
), scoped AS (
    SELECT *, 'table' AS scope, layer AS peers, len(attributes)::INT AS n_found FROM branches
    UNION ALL
    SELECT *, 'family', family, len(projected)::INT FROM branches
)
SELECT workbook, row_no, scope, family, layer, n_found,
       arg_min(n_found, row_no) OVER own AS n_expected, min(row_no) OVER own AS first_row_no
FROM scoped
WINDOW own AS (PARTITION BY workbook, dataset, scope, peers)
QUALIFY n_found <> n_expected
