WITH filled AS (
    SELECT area_id, fecha,
           if(NOT isnan(COLUMNS('^(?:acled|gdelt|opensky|maritime|ukmto)_.*')),
              COLUMNS('^(?:acled|gdelt|opensky|maritime|ukmto)_.*'), 0) AS '\0',
           nivel_riesgo
    FROM area_days
)
SELECT *,
       (isodow(fecha) - 1)::INT AS dia_semana, month(fecha)::INT AS mes, dayofyear(fecha)::INT AS dia_del_anio,
       coalesce(avg(acled_hormuz_n_violentos) OVER earlier, 0) AS acled_hormuz_n_violentos_ma7,
       coalesce(avg(acled_region_n_explosions) OVER earlier, 0) AS acled_region_n_explosions_ma7,
       coalesce(avg(gdelt_n_conflicto) OVER earlier, 0) AS gdelt_n_conflicto_ma7,
       coalesce(avg(maritime_severidad_sum) OVER earlier, 0) AS maritime_severidad_sum_ma7,
       coalesce(avg(maritime_n_incidentes) OVER earlier, 0) AS maritime_n_incidentes_ma7,
       coalesce(avg(ukmto_n_attacks) OVER earlier, 0) AS ukmto_n_attacks_ma7
FROM filled
WINDOW earlier AS (PARTITION BY area_id ORDER BY fecha ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
