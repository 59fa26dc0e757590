-- uses: original_advisories
SELECT fecha,
       count(*) AS ukmto_n_incidentes,
       count(*) FILTER (tipo = 'Attack') AS ukmto_n_attacks,
       count(*) FILTER (tipo = 'Suspicious') AS ukmto_n_suspicious,
       count(*) FILTER (tipo = 'Hijack') AS ukmto_n_hijack
FROM original_advisories
WHERE fecha IS NOT NULL
GROUP BY fecha
