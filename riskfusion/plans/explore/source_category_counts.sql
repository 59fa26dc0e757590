-- uses: media_first_sent, flight_state_flatten
WITH focus AS (
    SELECT * FROM conflict_events WHERE latitude BETWEEN 25 AND 27.5 AND longitude BETWEEN 55.5 AND 58
), categories(dataset, field, category, shown) AS (
    SELECT 'conflict', 'event_type', event_type, NULL FROM conflict_events
    UNION ALL SELECT 'conflict', 'country', country, 8 FROM conflict_events
    UNION ALL SELECT 'conflict_focus', 'event_type', event_type, NULL FROM focus
    UNION ALL SELECT 'conflict_focus', 'actor1', actor1, 8 FROM focus
    UNION ALL SELECT 'conflict_focus', 'month', strftime(event_date, '%Y-%m'), NULL FROM focus
              WHERE event_type IS NOT NULL
    UNION ALL SELECT 'media', 'quad_class', quad_class::TEXT, NULL FROM media_first_sent
    UNION ALL SELECT 'media', 'action_geo_country_code', action_geo_country_code, 8 FROM media_first_sent
    UNION ALL SELECT 'flights', 'origin_country', origin_country, 10 FROM flight_state_flatten
    UNION ALL SELECT 'incidents', 'tipo', tipo, NULL FROM maritime_incidents
    UNION ALL SELECT 'incidents', 'actor', actor, NULL FROM maritime_incidents
    UNION ALL SELECT 'incidents', 'region', region, NULL FROM maritime_incidents
    UNION ALL SELECT 'incidents', 'severidad', severidad::TEXT, NULL FROM maritime_incidents
)
SELECT dataset, field, category, count(*) AS n,
       row_number() OVER (PARTITION BY dataset, field ORDER BY n DESC, category)::INT AS rank
FROM categories
WHERE category IS NOT NULL
GROUP BY dataset, field, category, shown
QUALIFY shown IS NULL OR rank <= shown
