-- uses: feature_values, labelled_days
WITH variables AS (
    SELECT area_id, fecha, feature, value
    FROM feature_values
    WHERE feature IN (
        'acled_region_n_violentos', 'acled_region_n_explosions', 'acled_region_fatalities',
        'acled_hormuz_n_violentos', 'acled_hormuz_fatalities',
        'gdelt_n_eventos', 'gdelt_goldstein_mean', 'gdelt_goldstein_min',
        'gdelt_n_mentions', 'gdelt_n_articles', 'gdelt_n_conflicto',
        'maritime_n_incidentes', 'maritime_severidad_max', 'maritime_n_ataques_directos',
        'ukmto_n_incidentes', 'ukmto_n_attacks', 'opensky_n_vuelos'
    )
    UNION ALL
    SELECT area_id, fecha, 'nivel_num', target FROM labelled_days
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, nullif(corr(a.value, b.value), 'NaN') AS r
FROM variables AS a
JOIN variables AS b USING (area_id, fecha)
GROUP BY feature_a, feature_b
