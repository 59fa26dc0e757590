WITH relevant AS (
    SELECT * REPLACE (
        nullif(fraction_date, 'NaN') AS fraction_date,
        nullif(goldstein_scale, 'NaN') AS goldstein_scale, nullif(avg_tone, 'NaN') AS avg_tone,
        nullif(actor1_geo_lat, 'NaN') AS actor1_geo_lat, nullif(actor1_geo_long, 'NaN') AS actor1_geo_long,
        nullif(actor2_geo_lat, 'NaN') AS actor2_geo_lat, nullif(actor2_geo_long, 'NaN') AS actor2_geo_long,
        nullif(action_geo_lat, 'NaN') AS action_geo_lat, nullif(action_geo_long, 'NaN') AS action_geo_long
    )
    FROM media_events
    WHERE list_has_any([actor1_country_code, actor2_country_code, action_geo_country_code],
                       ['IRN', 'US', 'YEM', 'IRQ', 'SYR', 'JOR', 'ISR', 'SAU'])
       OR regexp_matches(concat_ws('|', actor1_geo_full_name, actor2_geo_full_name, action_geo_full_name),
                         '(?i)Iran|Hormuz|Yemen|Red Sea|United States|Iraq|Syria|Jordan|Gulf')
       OR regexp_matches(concat_ws('|', actor1_name, actor2_name),
                         '(?i)IRAN|UNITED STATES|HOUTHI|IRGC|PENTAGON|BIDEN|TRUMP')
    QUALIFY row_number() OVER (PARTITION BY global_event_id ORDER BY date_added) = 1
)
SELECT *,
       CASE WHEN len(event_day::TEXT) = 8 THEN try_strptime(event_day::TEXT, '%Y%m%d')::DATE END AS fecha,
       CASE WHEN action_geo_lat IS NULL OR action_geo_long IS NULL THEN 'desconocida'
            WHEN action_geo_lat BETWEEN 25 AND 27.5 AND action_geo_long BETWEEN 55.5 AND 58 THEN 'hormuz'
            WHEN action_geo_lat BETWEEN 11 AND 20 AND action_geo_long BETWEEN 41 AND 45 THEN 'mar_rojo'
            WHEN action_geo_lat BETWEEN 23 AND 26 AND action_geo_long BETWEEN 50 AND 56 THEN 'golfo_persico'
            ELSE 'region_amplia' END AS region
FROM relevant
