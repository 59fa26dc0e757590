-- Per naive Bayes model, split and level that occurs: how often it was true, predicted, and both.
-- uses: gaussian_nb_scores, complement_nb_scores
WITH scored AS (
    SELECT 'gaussian_nb' AS model, split, target, predicted FROM gaussian_nb_scores
    UNION ALL
    SELECT 'complement_nb', split, target, predicted FROM complement_nb_scores
)
SELECT model, split, class,
       count(*) FILTER (target = class) AS support,
       count(*) FILTER (predicted = class) AS n_predicted,
       count(*) FILTER (target = class AND predicted = class) AS hits,
       count(*) FILTER (target = class AND predicted = 0) AS as_bajo,
       count(*) FILTER (target = class AND predicted = 1) AS as_medio,
       count(*) FILTER (target = class AND predicted = 2) AS as_alto,
       2 * hits / (support + n_predicted) AS f1
FROM (SELECT *, unnest(list_distinct([target, predicted])) AS class FROM scored)
GROUP BY model, split, class
