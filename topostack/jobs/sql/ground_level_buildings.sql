WITH texts AS (
    SELECT *, try(st_astext(st_geomfromwkb(geometrie))) AS wkt FROM detail_features
), shapes AS (
    SELECT *, regexp_extract_all(wkt, '(-?\d[^ ,()]*) (-?\d[^ ,()]*)', 1)::DOUBLE[] AS xs,
           regexp_extract_all(wkt, '(-?\d[^ ,()]*) (-?\d[^ ,()]*)', 2)::DOUBLE[] AS ys,
           coalesce(len(xs) > 0 AND NOT regexp_matches(wkt, '(?i)nan|inf|collection'), false) AS usable
    FROM texts
), ground AS (
    SELECT *, CASE WHEN usable THEN hex(geometrie) END AS wkb_hex
    FROM shapes WHERE relatievehoogteligging = 0
)
SELECT identificatie_lokaalid, NULL::VARCHAR AS bgt_type, identificatiebagpnd, wkb_hex
FROM ground WHERE layer = 'BGT_PND_pand'
UNION
SELECT identificatie_lokaalid, bgt_type, NULL, wkb_hex
FROM ground WHERE layer IN ('BGT_OBW_opslagtank', 'BGT_OBW_overkapping')
