WITH definitions AS (
    SELECT workbook, row_no, lower(schema_name) AS dataset, table_name AS layer,
           category || '_' || geotype AS family,
           [regexp_replace(a, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR a IN split(attrs, ',')] AS attributes
    FROM view_sheet
    WHERE row_no > 1 AND schema_name || table_name || category || geotype || attrs IS NOT NULL
), resolved AS (
    SELECT *, (dataset, layer) IN (SELECT (dataset, layer) FROM layer_columns) AS is_branch
    FROM definitions
)
SELECT workbook, row_no, dataset, layer, family, array_to_string(attributes, ',') AS attributes,
       len(resolved.attributes)::INT AS n_attributes,
       CASE WHEN is_branch THEN sum(is_branch::INT) OVER (own ORDER BY row_no) END::INT AS branch_no,
       (sum(is_branch::INT) OVER own)::INT AS n_branches
FROM resolved
WINDOW own AS (PARTITION BY workbook, dataset, family)
