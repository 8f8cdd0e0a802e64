WITH versions AS (
    SELECT DISTINCT layer, identificatie_lokaalid,
           CASE WHEN regexp_full_match(tijdstipregistratie, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{3})?')
                 AND tijdstipregistratie NOT LIKE '0000%'
                THEN try_cast(tijdstipregistratie || 'Z' AS TIMESTAMPTZ) END AS started_at,
           CASE WHEN regexp_full_match(eindregistratie, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{3})?')
                 AND eindregistratie NOT LIKE '0000%'
                THEN try_cast(eindregistratie || 'Z' AS TIMESTAMPTZ) END AS ended_at
    FROM detail_features
    WHERE started_at IS NOT NULL AND identificatie_lokaalid IS NOT NULL
)
SELECT layer, identificatie_lokaalid, (row_number() OVER own)::INT AS version_no, started_at, ended_at,
       lead(started_at) OVER own AS next_started_at,
       CASE WHEN ended_at IS NULL THEN 'not_closed'
            WHEN ended_at < next_started_at THEN 'gap' ELSE 'overlap' END AS problem
FROM versions
WINDOW own AS (PARTITION BY layer, identificatie_lokaalid ORDER BY started_at, ended_at NULLS LAST)
QUALIFY next_started_at IS NOT NULL AND ended_at IS DISTINCT FROM next_started_at
