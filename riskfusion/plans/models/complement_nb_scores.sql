-- uses: scaled_values, complement_nb_weights
WITH scores AS (
    SELECT area_id, fecha, split, target, class, sum(minmax * weight) AS score
    FROM scaled_values
    JOIN complement_nb_weights USING (feature)
    WHERE split != 'train'
    GROUP BY ALL
)
SELECT area_id, fecha, split, target,
       first(class ORDER BY score DESC, class) AS predicted,
       max(score) FILTER (class = 0) AS score_bajo,
       max(score) FILTER (class = 1) AS score_medio,
       max(score) FILTER (class = 2) AS score_alto
FROM scores
GROUP BY ALL
