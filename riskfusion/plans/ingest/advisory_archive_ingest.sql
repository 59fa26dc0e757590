-- uses: advisory_lines
WITH matches AS (
    SELECT *, regexp_extract(
        line,
        '^(UKMTO[\s\pZ]+INCIDENT[\s\pZ]+[\pL\pN_/]+)[\s\pZ]+(\d\d/\d\d/\d{4})[\s\pZ]+(\d\d:\d\d)[\s\pZ]+(.+)$',
        ['referencia', 'fecha_raw', 'hora', 'nombre']
    ) AS part
    FROM advisory_lines
)
SELECT doc_id, line_no, part.referencia, try_strptime(part.fecha_raw, '%d/%m/%Y')::DATE AS fecha, part.fecha_raw,
       part.hora, part.nombre, mes, regexp_matches(part.referencia, '/\d+$') AS es_update
FROM matches
WHERE part.referencia != ''
