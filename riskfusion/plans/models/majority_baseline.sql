-- uses: model_features
WITH guessed AS (
    SELECT split, target,
           (SELECT target FROM model_features WHERE split = 'train'
            GROUP BY target ORDER BY count(*) DESC, target LIMIT 1) AS guess
    FROM model_features
), shares AS (
    SELECT split, guess, count(*) AS n_rows, avg((target = guess)::INT) AS accuracy,
           2 * accuracy / (1 + accuracy) AS f1, 1 + count(DISTINCT target) FILTER (target != guess) AS n_levels
    FROM guessed
    GROUP BY split, guess
)
SELECT split, ['BAJO', 'MEDIO', 'ALTO'][guess + 1] AS level, n_rows, accuracy, f1 / n_levels AS f1_macro,
       if(guess = 2, f1, 0) AS f1_alto, CASE WHEN accuracy < 1 THEN 0::DOUBLE END AS kappa
FROM shares
