-- uses: labelled_days
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY fecha) AS day_no, count(DISTINCT fecha) OVER () AS n FROM labelled_days
)
SELECT area_id, fecha,
       CASE WHEN day_no <= n * 3 // 5 THEN 'train'
            WHEN day_no <= n * 3 // 5 + n // 5 THEN 'val' ELSE 'test' END AS split,
       target,
       acled_region_n_eventos::DOUBLE AS acled_region_n_eventos,
       acled_region_n_violentos::DOUBLE AS acled_region_n_violentos,
       ln(1 + acled_region_fatalities) AS acled_region_fatalities,
       acled_region_n_explosions::DOUBLE AS acled_region_n_explosions,
       acled_hormuz_n_eventos::DOUBLE AS acled_hormuz_n_eventos,
       (acled_hormuz_n_violentos > 0)::DOUBLE AS acled_hormuz_n_violentos,
       ln(1 + gdelt_n_eventos) AS gdelt_n_eventos,
       gdelt_goldstein_mean,
       gdelt_goldstein_min,
       ln(1 + gdelt_n_conflicto) AS gdelt_n_conflicto,
       maritime_n_incidentes::DOUBLE AS maritime_n_incidentes,
       maritime_severidad_max::DOUBLE AS maritime_severidad_max,
       (maritime_n_hormuz > 0)::DOUBLE AS maritime_n_hormuz,
       maritime_n_ataques_directos::DOUBLE AS maritime_n_ataques_directos,
       ukmto_n_incidentes::DOUBLE AS ukmto_n_incidentes,
       ln(1 + ukmto_n_attacks) AS ukmto_n_attacks,
       dia_semana::DOUBLE AS dia_semana,
       mes::DOUBLE AS mes,
       acled_hormuz_n_violentos_ma7,
       acled_region_n_explosions_ma7,
       ln(1 + gdelt_n_conflicto_ma7) AS gdelt_n_conflicto_ma7,
       maritime_severidad_sum_ma7,
       maritime_n_incidentes_ma7,
       ukmto_n_attacks_ma7
FROM numbered
