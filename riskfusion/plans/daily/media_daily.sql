-- uses: media_first_sent
SELECT fecha,
       count(*) AS gdelt_n_eventos,
       avg(goldstein_scale) AS gdelt_goldstein_mean,
       min(goldstein_scale) AS gdelt_goldstein_min,
       coalesce(sum(num_mentions), 0)::BIGINT AS gdelt_n_mentions,
       coalesce(sum(num_articles), 0)::BIGINT AS gdelt_n_articles,
       count(*) FILTER (quad_class = 3) AS gdelt_n_conflicto
FROM media_first_sent
WHERE fecha IS NOT NULL
GROUP BY fecha
