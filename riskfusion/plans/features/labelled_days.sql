-- The area-days that carry a valid risk level, with its class code.
-- uses: area_daily_features
SELECT *, (list_position(['BAJO', 'MEDIO', 'ALTO'], nivel_riesgo) - 1)::INT AS target
FROM area_daily_features
WHERE nivel_riesgo IN ('BAJO', 'MEDIO', 'ALTO')
