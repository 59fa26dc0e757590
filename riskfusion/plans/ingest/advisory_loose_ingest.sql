-- uses: advisory_lines
WITH kinds AS (
    SELECT *,
           CASE WHEN regexp_matches(line, 'Advisory|Warning|Incident') AND regexp_matches(line, 'UKMTO #\d+|\d{4}-\d+')
                THEN 'header'
                WHEN regexp_matches(line,
                                    '^\d\d?[\s\pZ]+(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[\s\pZ]+\d{4}')
                THEN 'date'
                WHEN regexp_matches(line, '\d+°\d+''[\s\pZ]*[NS].*\d+°\d+''[\s\pZ]*[EW]') THEN 'position'
                WHEN len(line) > 30 THEN 'description' END AS kind,
           count(*) FILTER (kind = 'header') OVER (PARTITION BY doc_id ORDER BY line_no) AS block_no
    FROM advisory_lines
)
SELECT arg_min(line, line_no) AS titulo,
       CASE WHEN titulo LIKE '%Advisory%' THEN 'Advisory'
            WHEN titulo LIKE '%Warning%' THEN 'Warning' ELSE 'Incident' END AS tipo,
       arg_max(line, line_no) FILTER (kind = 'date') AS fecha,
       arg_max(line, line_no) FILTER (kind = 'position') AS coordenadas,
       arg_min(line, line_no) FILTER (kind = 'description') AS descripcion,
       source_label,
       doc_id
FROM kinds
WHERE block_no > 0
GROUP BY doc_id, source_label, block_no
QUALIFY row_number() OVER (PARTITION BY titulo ORDER BY doc_id, block_no) = 1
