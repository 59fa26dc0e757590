-- uses: original_advisories
SELECT month_no, mes,
       count(tipo) AS n_originals,
       count(*) FILTER (tipo = 'Attack') AS n_attack,
       count(*) FILTER (tipo = 'Hijack') AS n_hijack,
       count(*) FILTER (tipo = 'Suspicious') AS n_suspicious,
       count(*) FILTER (tipo = 'Warning') AS n_warning
FROM (SELECT number::INT AS month_no, monthname(make_date(2024, number, 1)) AS mes FROM range(1, 12) AS months(number))
LEFT JOIN original_advisories USING (mes)
GROUP BY month_no, mes
