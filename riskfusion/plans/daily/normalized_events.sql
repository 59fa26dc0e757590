-- uses: media_first_sent, flight_state_flatten, advisory_archive_ingest, vessel_message_decode, hotspot_ingest
WITH records(event_time, source, country, lat, lon, text, event_type, value) AS (
    SELECT event_date::TIMESTAMP, 'conflict', country, latitude, longitude, notes, event_type, fatalities::DOUBLE
    FROM conflict_events
    UNION ALL
    SELECT fecha, 'media', action_geo_country_code, action_geo_lat, action_geo_long, action_geo_full_name, event_code,
           goldstein_scale
    FROM media_first_sent
    UNION ALL
    SELECT make_timestamp(last_contact * 1000000), 'flights', origin_country, latitude, longitude, callsign, NULL,
           baro_altitude
    FROM flight_state_flatten
    UNION ALL
    SELECT fecha, 'incidents', NULL, lat, lon, descripcion, tipo, severidad FROM maritime_incidents
    UNION ALL
    SELECT try_strptime(fecha_raw || ' ' || hora, '%d/%m/%Y %H:%M'), 'advisories', NULL, NULL, NULL, nombre,
           CASE WHEN nombre ILIKE '%attack%' THEN 'Attack' WHEN nombre ILIKE '%hijack%' THEN 'Hijack'
                WHEN nombre ILIKE '%suspicious%' THEN 'Suspicious' ELSE 'Warning' END, NULL
    FROM advisory_archive_ingest
    UNION ALL
    SELECT make_timestamp(epoch_us(received_at)), 'vessels', NULL, latitude, longitude, ship_name, msg_type, sog
    FROM vessel_message_decode
    UNION ALL
    SELECT acq_date, 'hotspots', NULL, latitude, longitude, source, NULL, frp FROM hotspot_ingest
)
SELECT * REPLACE (nullif(lat, 'NaN') AS lat, nullif(lon, 'NaN') AS lon) FROM records
