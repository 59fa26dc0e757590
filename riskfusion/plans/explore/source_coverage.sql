-- uses: area_daily_features
SELECT area_id, source,
       count(*) FILTER (n > 0 AND year(fecha) = 2024) AS days_with_data,
       days_with_data / 366 AS coverage,
       max(fecha) FILTER (n > 0 AND year(fecha) = 2024) AS last_day,
       coalesce(DATE '2024-12-31' - last_day, 366)::INT AS days_missing_at_end
FROM area_daily_features UNPIVOT (n FOR source IN (
    acled_region_n_eventos AS conflict, gdelt_n_eventos AS media, opensky_n_vuelos AS flights,
    maritime_n_incidentes AS incidents, ukmto_n_incidentes AS advisories
))
GROUP BY area_id, source
