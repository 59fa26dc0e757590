-- uses: naive_bayes_margins
WITH lines AS (
    SELECT DISTINCT model, split, unnest([0, 1, 2]) AS class FROM naive_bayes_margins
)
SELECT model, split, ['BAJO', 'MEDIO', 'ALTO'][class + 1] AS actual, unnest(['BAJO', 'MEDIO', 'ALTO']) AS predicted,
       coalesce(unnest([as_bajo, as_medio, as_alto]), 0) AS n, coalesce(support, 0) AS support
FROM lines
LEFT JOIN naive_bayes_margins USING (model, split, class)
