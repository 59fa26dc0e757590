-- Each stored news event once, as the earliest export carried it.
SELECT * REPLACE (
    nullif(goldstein_scale, 'NaN') AS goldstein_scale,
    nullif(avg_tone, 'NaN') AS avg_tone,
    nullif(action_geo_lat, 'NaN') AS action_geo_lat,
    nullif(action_geo_long, 'NaN') AS action_geo_long
), CASE WHEN len(event_day::TEXT) = 8 THEN try_strptime(event_day::TEXT, '%Y%m%d')::DATE END AS fecha
FROM media_events
QUALIFY row_number() OVER (PARTITION BY global_event_id ORDER BY date_added) = 1
