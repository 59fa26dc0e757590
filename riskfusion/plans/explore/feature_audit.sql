-- uses: feature_values
WITH moments AS (
    SELECT feature, count(*)::DOUBLE AS n, avg((value = 0)::INT) AS zero_share, min(value) = max(value) AS is_constant,
           avg(centred ^ 3) / avg(centred ^ 2) ^ 1.5 * sqrt(n * (n - 1)) / (n - 2) AS skew
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature) AS centred FROM feature_values)
    GROUP BY feature
)
SELECT feature, zero_share, is_constant,
       CASE WHEN is_constant OR n < 3 THEN NULL WHEN abs(skew) <= 1e-9 THEN 0 ELSE skew END AS skewness
FROM moments
