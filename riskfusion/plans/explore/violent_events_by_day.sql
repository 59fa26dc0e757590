SELECT event_date AS fecha,
       count(*) FILTER (event_type = 'Explosions/Remote violence') AS explosions,
       count(*) FILTER (event_type = 'Battles') AS battles,
       count(*) FILTER (event_type = 'Violence against civilians') AS against_civilians
FROM conflict_events
GROUP BY fecha
HAVING explosions + battles + against_civilians > 0
