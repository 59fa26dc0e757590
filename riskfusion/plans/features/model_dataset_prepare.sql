-- uses: scaled_values
FROM (SELECT area_id, fecha, split, target, feature, standard FROM scaled_values)
PIVOT (first(standard) FOR feature IN (
    'acled_region_n_eventos', 'acled_region_n_violentos', 'acled_region_fatalities', 'acled_region_n_explosions',
    'acled_hormuz_n_eventos', 'acled_hormuz_n_violentos',
    'gdelt_n_eventos', 'gdelt_goldstein_mean', 'gdelt_goldstein_min', 'gdelt_n_conflicto',
    'maritime_n_incidentes', 'maritime_severidad_max', 'maritime_n_hormuz', 'maritime_n_ataques_directos',
    'ukmto_n_incidentes', 'ukmto_n_attacks', 'dia_semana', 'mes',
    'acled_hormuz_n_violentos_ma7', 'acled_region_n_explosions_ma7', 'gdelt_n_conflicto_ma7',
    'maritime_severidad_sum_ma7', 'maritime_n_incidentes_ma7', 'ukmto_n_attacks_ma7'
))
