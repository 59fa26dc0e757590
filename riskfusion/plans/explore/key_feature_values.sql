-- One row per area-day and key feature.
-- uses: feature_values
SELECT * FROM feature_values
WHERE feature IN ('acled_region_n_violentos', 'acled_hormuz_n_violentos', 'gdelt_goldstein_mean', 'gdelt_n_conflicto',
                  'ukmto_n_attacks', 'maritime_severidad_max')
