-- uses: labelled_days
WITH weekdays AS (
    SELECT unnest(range(7))::INT AS dia_semana, unnest(['Lun', 'Mar', 'Mie', 'Jue', 'Vie', 'Sab', 'Dom']) AS dia_nombre
), means AS (
    FROM (SELECT dia_semana, mes, target FROM labelled_days)
    PIVOT (avg(target) FOR mes IN (
        1 AS ene, 2 AS feb, 3 AS mar, 4 AS abr, 5 AS may, 6 AS jun,
        7 AS jul, 8 AS ago, 9 AS sep, 10 AS oct, 11 AS nov, 12 AS dic
    ))
)
SELECT * FROM weekdays LEFT JOIN means USING (dia_semana)
