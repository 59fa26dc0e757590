-- uses: feature_correlations
SELECT feature_a AS feature, r, row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, feature_a)::INT AS rank
FROM feature_correlations
WHERE feature_b = 'nivel_num' AND feature_a != 'nivel_num'
