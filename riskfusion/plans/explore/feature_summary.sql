WITH cells AS (
    SELECT feature, coalesce(isnan(stored), true) AS missing, if(missing, 0, stored) AS value
    FROM area_days UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE (area_id, fecha, nivel_riesgo))))
)
SELECT feature, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing, avg(value) AS mean,
       stddev_samp(value) AS deviation, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM cells
GROUP BY feature
