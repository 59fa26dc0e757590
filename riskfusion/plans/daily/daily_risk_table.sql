-- uses: study_days, conflict_daily, media_daily, flights_daily, incident_daily_ingest, advisories_daily
WITH fused AS (
    SELECT fecha, coalesce(COLUMNS('^(?:acled|gdelt|opensky|maritime|ukmto)_.*'), 0) AS '\0'
    FROM study_days
    LEFT JOIN conflict_daily USING (fecha)
    LEFT JOIN media_daily USING (fecha)
    LEFT JOIN flights_daily USING (fecha)
    LEFT JOIN incident_daily_ingest USING (fecha)
    LEFT JOIN advisories_daily USING (fecha)
)
SELECT *,
       CASE WHEN acled_hormuz_n_violentos > 0 OR acled_hormuz_fatalities > 0 OR maritime_severidad_max >= 4
                 OR ukmto_n_attacks >= 2 THEN 'ALTO'
            WHEN ukmto_n_attacks >= 1 OR ukmto_n_incidentes >= 1 OR maritime_n_incidentes >= 1
                 OR maritime_severidad_max >= 2 OR acled_region_n_explosions > 35 OR gdelt_n_conflicto > 10 THEN 'MEDIO'
            ELSE 'BAJO' END AS nivel_riesgo,
       (isodow(fecha) - 1)::INT AS dia_semana, month(fecha)::INT AS mes, dayofyear(fecha)::INT AS dia_del_anio,
       coalesce(avg(acled_hormuz_n_violentos) OVER earlier, 0) AS acled_hormuz_n_violentos_ma7,
       coalesce(avg(acled_region_n_explosions) OVER earlier, 0) AS acled_region_n_explosions_ma7,
       coalesce(avg(gdelt_n_conflicto) OVER earlier, 0) AS gdelt_n_conflicto_ma7,
       coalesce(avg(maritime_severidad_sum) OVER earlier, 0) AS maritime_severidad_sum_ma7,
       coalesce(avg(maritime_n_incidentes) OVER earlier, 0) AS maritime_n_incidentes_ma7,
       coalesce(avg(ukmto_n_attacks) OVER earlier, 0) AS ukmto_n_attacks_ma7
FROM fused
WINDOW earlier AS (ORDER BY fecha ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
