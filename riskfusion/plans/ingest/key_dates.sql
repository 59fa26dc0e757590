-- The attack days and control days whose air traffic is compared.
FROM (
    VALUES (DATE '2024-01-28', 'ataque_torre22_jordan'), (DATE '2024-03-01', 'control_marzo'),
           (DATE '2024-04-13', 'ataque_iran_israel_dia1'), (DATE '2024-04-14', 'ataque_iran_israel_dia2'),
           (DATE '2024-04-15', 'post_ataque'), (DATE '2024-06-15', 'control_junio'),
           (DATE '2024-08-10', 'control_agosto'), (DATE '2024-10-01', 'respuesta_israel_iran'),
           (DATE '2024-10-02', 'post_respuesta')
) AS labelled(fecha, label)
