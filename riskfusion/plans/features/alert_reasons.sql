-- uses: labelled_days
WITH shocks AS (
    SELECT *,
           acled_region_fatalities / (acled_region_n_eventos + 1) AS indice_letalidad,
           avg(indice_letalidad) OVER (PARTITION BY area_id ORDER BY fecha ROWS 6 PRECEDING) AS letalidad_ma7,
           indice_letalidad / (letalidad_ma7 + 1e-6) AS shock_letalidad
    FROM labelled_days
)
SELECT area_id, fecha, indice_letalidad, letalidad_ma7, shock_letalidad,
       lag(acled_region_fatalities) OVER series AS acled_region_fatalities_lag1,
       lag(gdelt_n_eventos) OVER series AS gdelt_n_eventos_lag1,
       lag(shock_letalidad) OVER series AS shock_letalidad_lag1,
       lag(target) OVER series AS target_lag1,
       shock_letalidad > 1.5 AS is_shock,
       gdelt_n_eventos > 200 AS is_media_surge,
       target_lag1 = 2 AS was_alto,
       coalesce(nullif(concat_ws(' | ',
           CASE WHEN is_shock THEN printf('Lethality is %.2f times its weekly mean', shock_letalidad) END,
           CASE WHEN is_media_surge THEN printf('News volume is unusual at %d events', gdelt_n_eventos) END,
           CASE WHEN was_alto THEN 'The previous day was already ALTO' END
       ), ''), 'All indicators are within their normal range') AS explanation
FROM shocks
WINDOW series AS (PARTITION BY area_id ORDER BY fecha)
QUALIFY row_number() OVER series > 7
