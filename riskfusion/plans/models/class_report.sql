-- uses: naive_bayes_margins
WITH lines AS (
    SELECT *, unnest([['BAJO', 'MEDIO', 'ALTO'][class + 1], 'macro', 'weighted']) AS label,
           unnest([1, 1, support]) AS weight
    FROM naive_bayes_margins
)
SELECT model, split, label, sum(support)::BIGINT AS support,
       sum(as_bajo)::BIGINT AS as_bajo, sum(as_medio)::BIGINT AS as_medio, sum(as_alto)::BIGINT AS as_alto,
       weighted_avg(hits / greatest(n_predicted, 1), weight) AS precision,
       weighted_avg(hits / greatest(support, 1), weight) AS recall,
       weighted_avg(f1, weight) AS f1
FROM lines
GROUP BY model, split, label
