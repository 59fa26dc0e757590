-- uses: media_first_sent, flight_state_flatten
WITH measured(dataset, measure, value) AS (
    SELECT 'media', 'goldstein_scale', goldstein_scale FROM media_first_sent
    UNION ALL SELECT 'media', 'avg_tone', avg_tone FROM media_first_sent
    UNION ALL SELECT 'flights', 'baro_altitude', baro_altitude FROM flight_state_flatten
    UNION ALL SELECT 'flights', 'velocity', velocity FROM flight_state_flatten
    UNION ALL SELECT 'incidents', 'severidad', severidad FROM maritime_incidents
)
SELECT dataset, measure, count(*) AS n_rows, count(value) AS n_values, avg(value) AS mean,
       stddev_samp(value) AS deviation, min(value) AS minimum, max(value) AS maximum
FROM measured
GROUP BY dataset, measure
