-- uses: vessel_message_decode
SELECT make_timestamp(epoch_us(received_at))::DATE AS fecha,
       count(DISTINCT mmsi) AS ais_n_buques,
       count(DISTINCT mmsi) FILTER (ship_type = 80) AS ais_n_tanqueros,
       count(DISTINCT mmsi) FILTER (nav_status = 1) AS ais_n_fondead,
       avg(sog) AS ais_vel_promedio
FROM vessel_message_decode
GROUP BY fecha
