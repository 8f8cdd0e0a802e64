WITH requests AS (
    SELECT DISTINCT * FROM map_requests
    WHERE request_type = 'map' AND view_name IS NOT NULL AND xmin <= xmax AND ymin <= ymax
      AND isfinite(xmin) AND isfinite(ymin) AND isfinite(xmax) AND isfinite(ymax)
)
SELECT to_timestamp((floor(epoch(requested_at) / 900) - earlier) * 900) AS window_start, view_name,
       count(*) AS n_requests, count(DISTINCT client_id) AS n_clients, max(xmax - xmin) AS max_width_m
FROM (SELECT *, unnest([0, 1, 2, 3]) AS earlier FROM requests)
GROUP BY ALL
