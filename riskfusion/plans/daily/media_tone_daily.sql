-- uses: media_focus_events
SELECT fecha,
       count(*) AS gdelt_n_eventos,
       avg(goldstein_scale) AS gdelt_tono_promedio,
       min(goldstein_scale) AS gdelt_tono_min,
       avg(avg_tone) AS gdelt_avgtone,
       coalesce(sum(num_mentions), 0)::BIGINT AS gdelt_n_menciones,
       coalesce(sum(num_articles), 0)::BIGINT AS gdelt_n_articulos
FROM media_focus_events
WHERE fecha IS NOT NULL
GROUP BY fecha
