-- One row per area-day and numeric daily feature.
-- uses: area_daily_features
FROM area_daily_features UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (area_id, fecha, nivel_riesgo))))
