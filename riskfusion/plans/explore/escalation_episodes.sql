WITH raised AS (
    SELECT *, fecha - (row_number() OVER (PARTITION BY area_id ORDER BY fecha))::INT AS island
    FROM area_days
    WHERE nivel_riesgo IN ('MEDIO', 'ALTO')
), episodes AS (
    SELECT area_id, min(fecha) AS start_day, max(fecha) AS end_day, count(*) AS n_days,
           count(*) FILTER (nivel_riesgo = 'ALTO') AS n_alto,
           min(fecha) FILTER (nivel_riesgo = 'ALTO') AS first_alto_day,
           coalesce(sum(acled_region_fatalities), 0)::BIGINT AS fatalities,
           coalesce(sum(maritime_n_incidentes), 0)::BIGINT AS incidents,
           coalesce(sum(ukmto_n_attacks), 0)::BIGINT AS attacks
    FROM raised
    GROUP BY area_id, island
)
SELECT episodes.*, coalesce(next_day.nivel_riesgo = 'BAJO', false) AS ended_calm
FROM episodes
LEFT JOIN area_days AS next_day ON next_day.area_id = episodes.area_id AND next_day.fecha = end_day + 1
