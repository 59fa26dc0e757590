SELECT region, count(*) AS n_incidents, avg(severidad) AS mean_severity,
       row_number() OVER (ORDER BY mean_severity DESC NULLS LAST, region)::INT AS rank
FROM maritime_incidents
WHERE region IS NOT NULL
GROUP BY region
