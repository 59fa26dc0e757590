-- uses: naive_bayes_margins
WITH totals AS (
    SELECT model, split, sum(support)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy, avg(f1) AS f1_macro,
           sum(if(class = 2, f1, 0)) AS f1_alto, sum(support * n_predicted) / n_rows ^ 2 AS by_chance
    FROM naive_bayes_margins
    GROUP BY model, split
)
SELECT * EXCLUDE (by_chance), (accuracy - by_chance) / nullif(1 - by_chance, 0) AS kappa FROM totals
