WITH events AS (
    SELECT *,
           event_type IN ('Explosions/Remote violence', 'Battles', 'Violence against civilians') AS violent,
           latitude BETWEEN 25 AND 27.5 AND longitude BETWEEN 55.5 AND 58 AS inside
    FROM conflict_events
), region AS (
    SELECT event_date AS fecha,
           count(event_type) AS acled_region_n_eventos,
           count(*) FILTER (violent) AS acled_region_n_violentos,
           coalesce(sum(fatalities), 0)::BIGINT AS acled_region_fatalities,
           count(*) FILTER (event_type = 'Explosions/Remote violence') AS acled_region_n_explosions
    FROM events
    GROUP BY fecha
), focus AS (
    SELECT event_date AS fecha,
           count(event_type) AS acled_hormuz_n_eventos,
           count(*) FILTER (violent) AS acled_hormuz_n_violentos,
           coalesce(sum(fatalities), 0)::BIGINT AS acled_hormuz_fatalities
    FROM events
    WHERE inside
    GROUP BY fecha
)
SELECT * FROM region LEFT JOIN focus USING (fecha)
