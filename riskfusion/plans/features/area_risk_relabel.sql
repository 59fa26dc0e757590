-- uses: area_daily_features
SELECT area_id, fecha,
       CASE WHEN acled_hormuz_n_violentos > 0 OR acled_hormuz_fatalities > 0 OR maritime_severidad_max >= 4
                 OR ukmto_n_attacks >= 2 THEN 'ALTO'
            WHEN ukmto_n_attacks >= 1 OR ukmto_n_incidentes >= 1 OR maritime_n_incidentes >= 1
                 OR maritime_severidad_max >= 2 OR acled_region_n_explosions > 35 OR gdelt_n_conflicto > 10 THEN 'MEDIO'
            ELSE 'BAJO' END AS rule_level,
       nivel_riesgo IS DISTINCT FROM rule_level AS differs,
       greatest(acled_region_n_eventos, gdelt_n_eventos, maritime_n_incidentes, ukmto_n_incidentes) > 0 AS is_active
FROM area_daily_features
