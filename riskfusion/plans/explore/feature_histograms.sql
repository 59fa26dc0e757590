-- uses: key_feature_values
WITH measured AS (
    SELECT feature, 30 AS n_bins, value FROM key_feature_values
), ranges AS (
    SELECT feature, n_bins,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           (max(value) + if(min(value) = max(value), 0.5, 0) - low) / n_bins AS width
    FROM measured
    WHERE value IS NOT NULL
    GROUP BY feature, n_bins
), binned AS (
    SELECT feature, value, least(floor((value - low) / width + 1e-9), n_bins - 1)::INT AS bin
    FROM measured
    JOIN ranges USING (feature, n_bins)
)
SELECT feature, bin, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge, count(value) AS n
FROM (SELECT *, unnest(range(n_bins))::INT AS bin FROM ranges)
LEFT JOIN binned USING (feature, bin)
GROUP BY ALL
