-- uses: study_days, media_first_sent, flight_state_flatten, vessel_message_decode, hotspot_ingest
WITH records AS (
    SELECT event_date AS fecha, latitude, longitude, event_type, fatalities FROM conflict_events
    UNION ALL BY NAME
    SELECT fecha, action_geo_lat AS latitude, action_geo_long AS longitude, num_articles, num_mentions, goldstein_scale
    FROM media_first_sent
    UNION ALL BY NAME
    SELECT fecha, latitude, longitude, icao24, baro_altitude, velocity FROM flight_state_flatten
    UNION ALL BY NAME
    SELECT make_timestamp(epoch_us(received_at))::DATE AS fecha, latitude, longitude, mmsi, ship_type, nav_status, sog
    FROM vessel_message_decode
    UNION ALL BY NAME
    SELECT acq_date AS fecha, latitude, longitude, source AS sensor, frp FROM hotspot_ingest
), placed AS (
    SELECT *, (SELECT arg_min(region, (priority, region)) FROM watch_boxes
               WHERE latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max) AS region
    FROM records
), counted AS (
    SELECT *, count(event_type) OVER (PARTITION BY fecha, region, event_type) AS n_of_type FROM placed
), slots AS (
    SELECT region, unnest((SELECT list(fecha) FROM study_days)) AS fecha FROM watch_boxes
)
SELECT fecha::TEXT || '_' || region AS ventana_id, fecha, region,
       count(event_type) AS acled_n_eventos,
       coalesce(sum(fatalities), 0)::BIGINT AS acled_fatalidades,
       first(event_type ORDER BY n_of_type DESC, event_type) AS acled_tipo_dominante,
       coalesce(sum(num_articles), 0)::BIGINT AS gdelt_n_articulos,
       coalesce(sum(num_mentions), 0)::BIGINT AS gdelt_n_menciones_geo,
       coalesce(avg(goldstein_scale), 0) AS gdelt_tono_promedio,
       coalesce(stddev_samp(goldstein_scale), 0) AS gdelt_tono_std,
       count(icao24) AS opensky_n_vuelos,
       coalesce(avg(baro_altitude), 0) AS opensky_alt_promedio,
       coalesce(avg(velocity), 0) AS opensky_vel_promedio,
       count(DISTINCT mmsi) AS ais_n_buques,
       count(DISTINCT mmsi) FILTER (ship_type = 80) AS ais_n_tanqueros,
       count(DISTINCT mmsi) FILTER (nav_status = 1) AS ais_n_fondead,
       coalesce(avg(sog), 0) AS ais_vel_promedio,
       count(sensor) AS firms_n_hotspots,
       coalesce(sum(frp), 0) AS firms_frp_total,
       coalesce(max(frp), 0) AS firms_frp_max
FROM slots
LEFT JOIN counted USING (fecha, region)
GROUP BY fecha, region
