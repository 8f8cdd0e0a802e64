WITH definitions AS (
    SELECT workbook, row_no, lower(schema_name) AS dataset, table_name AS layer,
           category || '_' || geotype AS family,
           [regexp_replace(a, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR a IN split(attrs, ',')] AS attributes
    FROM view_sheet
    WHERE row_no > 1 AND schema_name || table_name || category || geotype || attrs IS NOT NULL
), branches AS (
    SELECT *, [a FOR a IN attributes IF a <> 'geometrie'] AS projected
    FROM definitions SEMI JOIN layer_columns USING (dataset, layer)
), positions AS (
    SELECT *, unnest(projected) AS attribute, generate_subscripts(projected, 1)::INT AS column_no
    FROM branches
), merged AS (
    SELECT workbook, p.dataset, family, column_no,
           arg_min(attribute, row_no) FILTER (attribute <> 'null') AS first_name,
           coalesce(list(DISTINCT data_type) FILTER (data_type IS NOT NULL), ['STRING']) AS types,
           count(*) FILTER (attribute = 'null')::INT AS n_placeholders
    FROM positions p LEFT JOIN layer_columns c
        ON (c.dataset, c.layer, column_name) = (p.dataset, p.layer, attribute) AND attribute <> 'null'
    GROUP BY ALL
)
SELECT workbook, dataset, family, column_no, coalesce(first_name, 'col_' || column_no) AS column_name,
       CASE WHEN len(types) = 1 THEN types[1]
            WHEN NOT list_has_all(['INT', 'BIGINT', 'DOUBLE'], types) THEN 'CONFLICT'
            WHEN 'DOUBLE' IN types THEN 'DOUBLE' ELSE 'BIGINT' END AS data_type,
       n_placeholders
FROM merged
