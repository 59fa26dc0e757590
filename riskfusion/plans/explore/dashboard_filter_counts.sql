-- uses: normalized_events
WITH records AS (
    SELECT event_time::DATE AS fecha,
           coalesce(
               (SELECT min({priority: priority, region: region}).region
                FROM watch_boxes
                WHERE lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max),
               if(lat IS NULL OR lon IS NULL, 'desconocida', 'region_amplia')
           ) AS region,
           event_type AS category,
           source
    FROM normalized_events
)
SELECT coalesce(nullif(concat_ws(
           ',',
           if(grouping(fecha) = 0, 'fecha', NULL),
           if(grouping(region) = 0, 'region', NULL),
           if(grouping(category) = 0, 'category', NULL),
           if(grouping(source) = 0, 'source', NULL)
       ), ''), 'none') AS filters,
       fecha,
       region,
       category,
       source,
       count(*) AS n_records,
       count(DISTINCT fecha) AS n_days,
       min(fecha) AS first_day,
       max(fecha) AS last_day
FROM records
GROUP BY CUBE (fecha, region, category, source)
HAVING n_records > 0
