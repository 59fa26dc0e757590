-- uses: daily_risk_table
SELECT source,
       count(*) FILTER (n > 0) AS days_with_data,
       days_with_data / count(*) AS coverage,
       max(fecha) FILTER (n > 0) AS last_day,
       coalesce(max(fecha) - last_day, count(*))::INT AS days_missing_at_end
FROM daily_risk_table UNPIVOT (n FOR source IN (
    acled_region_n_eventos AS conflict, gdelt_n_eventos AS media, opensky_n_vuelos AS flights,
    maritime_n_incidentes AS incidents, ukmto_n_incidentes AS advisories
))
GROUP BY source
