-- The weight of each feature for each class of complement naive Bayes.
-- uses: scaled_values
WITH elsewhere AS (
    SELECT target AS class, feature, 1 + sum(sum(minmax)) OVER (PARTITION BY feature) - sum(minmax) AS total
    FROM scaled_values
    WHERE split = 'train'
    GROUP BY class, feature
)
SELECT class, feature, -ln(total / sum(total) OVER (PARTITION BY class)) AS weight FROM elsewhere
