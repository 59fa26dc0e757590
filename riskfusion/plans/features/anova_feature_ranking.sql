-- uses: shock_features
WITH classes AS (
    SELECT feature, count(*) AS n, avg(value) AS mean, var_pop(value) AS variance, min(value) < max(value) AS varies,
           sum(sum(value)) OVER whole / sum(count(*)) OVER whole AS grand_mean
    FROM shock_features UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (area_id, fecha, split, target))))
    WHERE split = 'train'
    GROUP BY feature, target
    WINDOW whole AS (PARTITION BY feature)
), scores AS (
    SELECT feature,
           CASE WHEN count(*) > 1 AND bool_or(varies) THEN
               (sum(n * (mean - grand_mean) ^ 2) / (count(*) - 1)) / (sum(n * variance) / (sum(n) - count(*)))
           END AS f_score
    FROM classes
    GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY printf('%.9g', f_score)::DOUBLE DESC NULLS LAST, feature)::INT AS rank,
       rank <= 15 AS selected
FROM scores
