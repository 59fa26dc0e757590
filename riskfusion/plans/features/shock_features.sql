-- uses: model_features
WITH indexed AS (
    SELECT *, acled_region_fatalities / (acled_region_n_eventos + 1) AS indice_letalidad FROM model_features
), shocks AS (
    SELECT *,
           avg(indice_letalidad) OVER (series ROWS 6 PRECEDING) AS letalidad_ma7,
           lag(indice_letalidad) OVER series
               / (avg(indice_letalidad) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) + 1e-6)
               AS shock_letalidad,
           lag(acled_region_fatalities) OVER series AS acled_region_fatalities_lag1,
           lag(gdelt_n_eventos) OVER series AS gdelt_n_eventos_lag1,
           lag(indice_letalidad, 2) OVER series
               / (avg(indice_letalidad) OVER (series ROWS BETWEEN 8 PRECEDING AND 2 PRECEDING) + 1e-6)
               AS shock_letalidad_lag1
    FROM indexed
    WINDOW series AS (PARTITION BY area_id ORDER BY fecha)
    QUALIFY row_number() OVER series > 8
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY fecha) AS day_no, count(DISTINCT fecha) OVER () AS n FROM shocks
)
SELECT * EXCLUDE (day_no, n) REPLACE (
    CASE WHEN day_no <= n * 3 // 5 THEN 'train' WHEN day_no <= n * 3 // 5 + n // 5 THEN 'val' ELSE 'test' END AS split
)
FROM numbered
