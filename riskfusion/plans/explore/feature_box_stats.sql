-- uses: key_feature_values
WITH boxed AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.5) OVER box AS median,
           quantile_cont(value, 0.75) OVER box AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM key_feature_values
    WHERE nivel_riesgo IN ('BAJO', 'MEDIO', 'ALTO')
    WINDOW box AS (PARTITION BY feature, nivel_riesgo)
)
SELECT feature, nivel_riesgo, count(*) AS n, q1, median, q3,
       least(min(value) FILTER (inside), q1) AS whisker_low,
       greatest(max(value) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY feature, nivel_riesgo, q1, median, q3
