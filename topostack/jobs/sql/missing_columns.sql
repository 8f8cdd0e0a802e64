WITH definitions AS (
    SELECT workbook, row_no, lower(schema_name) AS dataset, table_name AS layer,
           category || '_' || geotype AS family,
           [regexp_replace(a, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR a IN split(attrs, ',')] AS attributes
    FROM view_sheet
    WHERE row_no > 1 AND schema_name || table_name || category || geotype || attrs IS NOT NULL
), branches AS (
    SELECT *, [a FOR a IN attributes IF a <> 'geometrie'] AS projected
    FROM definitions SEMI JOIN layer_columns USING (dataset, layer)
), needed AS (
    SELECT DISTINCT *, unnest(attributes || ['geometrie', 'relatievehoogteligging']) AS column_name
    FROM branches
)
SELECT workbook, row_no, column_name, dataset, layer,
       list_position(attributes, column_name) AS attribute_no
FROM needed ANTI JOIN layer_columns USING (dataset, layer, column_name)
WHERE column_name <> 'null'
