-- uses: media_first_sent
SELECT global_event_id,
       CASE WHEN action_geo_lat IS NULL OR action_geo_long IS NULL THEN 'desconocida'
            ELSE coalesce(region, 'region_amplia') END AS region
FROM media_first_sent
LEFT JOIN watch_boxes ON action_geo_lat BETWEEN lat_min AND lat_max AND action_geo_long BETWEEN lon_min AND lon_max
QUALIFY row_number() OVER (PARTITION BY global_event_id ORDER BY priority, watch_boxes.region) = 1
