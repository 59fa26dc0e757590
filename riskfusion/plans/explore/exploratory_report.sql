-- uses: media_first_sent, flight_state_flatten, advisory_archive_ingest
WITH dated(name, day) AS (
    SELECT 'conflict', event_date FROM conflict_events
    UNION ALL SELECT 'conflict_focus', event_date FROM conflict_events
              WHERE latitude BETWEEN 25 AND 27.5 AND longitude BETWEEN 55.5 AND 58
    UNION ALL SELECT 'media', fecha FROM media_first_sent
    UNION ALL SELECT 'flights', fecha FROM flight_state_flatten
    UNION ALL SELECT 'incidents', fecha FROM maritime_incidents
    UNION ALL SELECT 'advisories', fecha FROM advisory_archive_ingest
    UNION ALL SELECT 'area_days', fecha FROM area_days
)
SELECT dataset, count(name) AS n_rows, count(name) - count(day) AS n_undated, count(DISTINCT day) AS n_days,
       min(day) AS first_day, max(day) AS last_day
FROM unnest(['conflict', 'conflict_focus', 'media', 'flights', 'incidents', 'advisories', 'area_days'])
    AS listed(dataset)
LEFT JOIN dated ON name = dataset
GROUP BY dataset
