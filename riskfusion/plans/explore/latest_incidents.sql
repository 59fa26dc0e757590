SELECT row_number() OVER (
           ORDER BY fecha DESC, severidad DESC NULLS LAST, vessel NULLS FIRST, tipo NULLS FIRST, region NULLS FIRST
       )::INT AS rank,
       fecha, severidad, vessel, tipo, region,
       CASE WHEN severidad >= 4 THEN 'ALTO' WHEN severidad >= 2 THEN 'MEDIO' ELSE 'BAJO' END AS nivel_riesgo
FROM maritime_incidents
QUALIFY rank <= 20
