-- uses: feature_values
SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.value, b.value), 'NaN') AS r
FROM feature_values AS a
JOIN feature_values AS b USING (area_id, fecha)
WHERE a.feature < b.feature
GROUP BY feature_a, feature_b
HAVING r > 0.94
