-- uses: scaled_values
WITH train AS (
    SELECT * FROM scaled_values WHERE split = 'train'
), spreads AS (
    SELECT var_pop(standard) AS spread FROM train GROUP BY feature
), normals AS (
    SELECT target AS class, feature, count(*) AS n, avg(standard) AS mean,
           var_pop(standard) + 1e-9 * (SELECT max(spread) FROM spreads) AS variance
    FROM train
    GROUP BY class, feature
), scores AS (
    SELECT area_id, fecha, split, target, class,
           -ln(n) - sum(ln(2 * pi() * variance) + (standard - mean) ^ 2 / variance) / 2 AS score
    FROM scaled_values
    JOIN normals USING (feature)
    WHERE split != 'train'
    GROUP BY area_id, fecha, split, target, class, n
), odds AS (
    SELECT *, exp(score - max(score) OVER (PARTITION BY area_id, fecha)) AS odds FROM scores
), shares AS (
    SELECT *, odds / sum(odds) OVER (PARTITION BY area_id, fecha) AS p FROM odds QUALIFY p >= 1e-12
)
SELECT area_id, fecha, split, target,
       first(class ORDER BY score DESC, class) AS predicted,
       sum(if(class = 0, p, 0)) AS p_bajo, sum(if(class = 1, p, 0)) AS p_medio, sum(if(class = 2, p, 0)) AS p_alto
FROM shares
GROUP BY ALL
