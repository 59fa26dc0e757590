SELECT fecha,
       count(tipo) AS maritime_n_incidentes,
       max(severidad) AS maritime_severidad_max,
       coalesce(sum(severidad), 0)::BIGINT AS maritime_severidad_sum,
       count(*) FILTER (region = 'hormuz') AS maritime_n_hormuz,
       count(*) FILTER (tipo IN ('missile_attack', 'drone_attack', 'airstrike', 'seizure'))
           AS maritime_n_ataques_directos
FROM maritime_incidents
GROUP BY fecha
