-- uses: model_features, complement_nb_scores
SELECT area_id, fecha,
       ['BAJO', 'MEDIO', 'ALTO'][target + 1] AS actual,
       ['BAJO', 'MEDIO', 'ALTO'][scores.predicted + 1] AS predicted,
       gdelt_n_eventos, gdelt_goldstein_min, ukmto_n_incidentes, maritime_severidad_max
FROM complement_nb_scores AS scores
JOIN model_features USING (area_id, fecha, split, target)
WHERE split = 'val' AND scores.predicted != target
