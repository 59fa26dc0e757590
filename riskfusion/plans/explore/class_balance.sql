-- uses: model_features
WITH scopes AS (
    SELECT scope, count(*) AS total,
           [count(*) FILTER (target = 0), count(*) FILTER (target = 1), count(*) FILTER (target = 2)] AS sizes
    FROM (SELECT target, unnest(['all', split, strftime(fecha, '%Y-%m')]) AS scope FROM model_features)
    GROUP BY scope
), levels AS (
    SELECT *, unnest(['BAJO', 'MEDIO', 'ALTO']) AS nivel_riesgo, unnest(sizes) AS n FROM scopes
)
SELECT scope, nivel_riesgo, n,
       n / total AS share,
       coalesce(1 / nullif(n, 0) / sum(1 / nullif(n, 0)) OVER whole, 0) AS inverse_prior,
       total / (count(nullif(n, 0)) OVER whole * nullif(n, 0)) AS balanced_weight,
       sizes[1] / nullif(sizes[3], 0) AS bajo_alto_ratio
FROM levels
WINDOW whole AS (PARTITION BY scope)
