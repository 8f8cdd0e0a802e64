WITH texts AS (
    SELECT feature_id, layer AS own_layer,
           * EXCLUDE (feature_id, ogc_fid, objectbegintijd, objecteindtijd, inonderzoek, optalud,
                      relatievehoogteligging, overbruggingisbeweegbaar, hoek, geometrie)
    FROM detail_features
), cells AS (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (feature_id, own_layer)) INTO NAME search_column VALUE search_value
), searches AS (
    SELECT DISTINCT request_id, search_column, search_value FROM map_requests WHERE request_type = 'search'
), known AS (
    SELECT column_name FROM (DESCRIBE detail_features) WHERE column_type = 'VARCHAR'
)
SELECT request_id, coalesce(search_column IN (FROM known), false) AS known_column,
       count(feature_id) AS n_features, count(DISTINCT own_layer) AS n_layers,
       min(feature_id) AS first_feature_id
FROM searches LEFT JOIN cells USING (search_column, search_value)
GROUP BY request_id, search_column
