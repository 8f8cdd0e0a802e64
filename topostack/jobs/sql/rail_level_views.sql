WITH texts AS (
    SELECT *, try(st_astext(st_geomfromwkb(geometrie))) AS wkt FROM detail_features
), shapes AS (
    SELECT *, regexp_extract_all(wkt, '(-?\d[^ ,()]*) (-?\d[^ ,()]*)', 1)::DOUBLE[] AS xs,
           regexp_extract_all(wkt, '(-?\d[^ ,()]*) (-?\d[^ ,()]*)', 2)::DOUBLE[] AS ys,
           coalesce(len(xs) > 0 AND NOT regexp_matches(wkt, '(?i)nan|inf|collection'), false) AS usable
    FROM texts
)
SELECT DISTINCT replace('spoor_lijn' || relatievehoogteligging, '-', '_') AS view_name,
       relatievehoogteligging AS lvl, identificatie_lokaalid, bgt_functie,
       CASE WHEN usable THEN hex(geometrie) END AS wkb_hex
FROM shapes
WHERE layer IN ('BGT_SPR_trein', 'BGT_SPR_tram', 'BGT_SPR_sneltram') AND lvl IS NOT NULL
