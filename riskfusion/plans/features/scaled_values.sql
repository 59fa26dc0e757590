-- One row per labelled day and model feature, with its value under both scalings fitted on the train days.
-- uses: model_features
WITH cells AS (
    FROM model_features UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (area_id, fecha, split, target))))
), fitted AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) AS low, max(value) - low AS span
    FROM cells
    WHERE split = 'train'
    GROUP BY feature
)
SELECT cells.*, (value - mean) / if(span = 0, 1, deviation) AS standard, (value - low) / if(span = 0, 1, span) AS minmax
FROM cells
JOIN fitted USING (feature)
