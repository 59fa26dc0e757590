-- uses: advisory_lines
WITH marked AS (
    SELECT *,
           regexp_extract(line, '(?i)^(Advisory|Attack|Suspicious Activity|Hijack|Warning)[\s\pZ]+UKMTO[\s\pZ]+#(\d+)$',
                          ['tipo', 'number']) AS header,
           count(*) FILTER (header['tipo'] != '') OVER (PARTITION BY doc_id ORDER BY line_no)::INT AS block_no
    FROM advisory_lines
), placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY doc_id, block_no ORDER BY line_no) AS place,
           place = 2 AND regexp_full_match(line, '(?i)\d\d?[\s\pZ]+(January|February|March|April|May|June|July|August|'
                                                 || 'September|October|November|December)[\s\pZ]+\d{4}') AS is_date
    FROM marked
    WHERE block_no > 0
), blocks AS (
    SELECT doc_id, block_no, arg_min(header, place) AS header, max(line) FILTER (is_date) AS fecha_raw,
           coalesce(string_agg(line, ' ' ORDER BY place) FILTER (place > 1 AND NOT is_date), '') AS text
    FROM placed
    GROUP BY doc_id, block_no
)
SELECT doc_id, block_no, try_cast(header.number AS BIGINT) AS ukmto_id, header.tipo,
       try_strptime(regexp_replace(fecha_raw, '[\s\pZ]+', ' ', 'g'), '%d %B %Y')::DATE AS fecha,
       fecha_raw,
       left(text, 500) AS descripcion,
       nullif(regexp_replace(regexp_extract(text, '\d+NM[\s\pZ]+[\pL\pN_]+[\s\pZ]+of[\s\pZ]+[^,.]+'),
                             '[\s\pZ]+$', ''), '') AS location_hint,
       right(fecha_raw, 4)::INT AS report_year
FROM blocks
