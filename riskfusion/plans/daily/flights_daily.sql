-- uses: flight_state_flatten
SELECT fecha,
       count(icao24) AS opensky_n_vuelos,
       count(*) FILTER (NOT on_ground) AS opensky_n_airborne,
       count(*) FILTER (on_ground) AS opensky_n_grounded,
       avg(baro_altitude) AS opensky_alt_media,
       avg(velocity) AS opensky_vel_media
FROM flight_state_flatten
GROUP BY fecha
