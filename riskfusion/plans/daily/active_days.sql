-- uses: daily_risk_table
SELECT * FROM daily_risk_table
WHERE acled_region_n_eventos > 0 OR gdelt_n_eventos > 0 OR maritime_n_incidentes > 0 OR ukmto_n_incidentes > 0
