-- uses: model_features
SELECT split, min(fecha) AS first_day, max(fecha) AS last_day, count(*) AS n_rows,
       count(*) FILTER (target = 0) AS n_bajo,
       count(*) FILTER (target = 1) AS n_medio,
       count(*) FILTER (target = 2) AS n_alto
FROM model_features
GROUP BY split
