-- uses: media_first_sent, flight_state_flatten
WITH measured(measure, n_bins, value) AS (
    SELECT 'goldstein_scale', 40, goldstein_scale FROM media_first_sent
    UNION ALL SELECT 'log_mentions', 40, ln(1 + num_mentions) FROM media_first_sent WHERE num_mentions >= 0
    UNION ALL SELECT 'airborne_altitude', 20, baro_altitude FROM flight_state_flatten WHERE NOT on_ground
), ranges AS (
    SELECT measure, n_bins,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           (max(value) + if(min(value) = max(value), 0.5, 0) - low) / n_bins AS width
    FROM measured
    WHERE value IS NOT NULL
    GROUP BY measure, n_bins
), binned AS (
    SELECT measure, value, least(floor((value - low) / width + 1e-9), n_bins - 1)::INT AS bin
    FROM measured
    JOIN ranges USING (measure, n_bins)
)
SELECT measure, bin, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge, count(value) AS n
FROM (SELECT *, unnest(range(n_bins))::INT AS bin FROM ranges)
LEFT JOIN binned USING (measure, bin)
GROUP BY ALL
