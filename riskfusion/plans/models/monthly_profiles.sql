-- uses: model_features
SELECT area_id, date_trunc('month', fecha)::DATE AS month_start,
       ['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic'][month(fecha)] AS mes_nombre,
       count(*) AS n_days,
       avg(gdelt_n_eventos) AS gdelt_n_eventos,
       avg(gdelt_goldstein_mean) AS gdelt_goldstein_mean,
       avg(gdelt_goldstein_min) AS gdelt_goldstein_min,
       avg(gdelt_n_conflicto) AS gdelt_n_conflicto,
       avg(ukmto_n_incidentes) AS ukmto_n_incidentes,
       avg(ukmto_n_attacks) AS ukmto_n_attacks,
       avg(maritime_n_incidentes) AS maritime_n_incidentes,
       avg(maritime_severidad_max) AS maritime_severidad_max,
       avg(acled_region_n_explosions) AS acled_region_n_explosions,
       100 * avg((target = 2)::INT) AS pct_alto,
       100 * avg((target = 1)::INT) AS pct_medio
FROM model_features
GROUP BY ALL
