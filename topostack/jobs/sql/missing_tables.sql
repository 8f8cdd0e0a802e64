WITH definitions AS (
    SELECT workbook, row_no, lower(schema_name) AS dataset, table_name AS layer,
           category || '_' || geotype AS family,
           [regexp_replace(a, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR a IN split(attrs, ',')] AS attributes
    FROM view_sheet
    WHERE row_no > 1 AND schema_name || table_name || category || geotype || attrs IS NOT NULL
)
SELECT workbook, row_no, dataset, layer, family,
       (row_number() OVER (PARTITION BY workbook ORDER BY row_no))::INT AS missing_no,
       count(*) OVER (PARTITION BY workbook) > 8 AS workbook_refused
FROM definitions ANTI JOIN layer_columns USING (dataset, layer)
