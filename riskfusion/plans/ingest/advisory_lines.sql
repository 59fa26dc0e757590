-- The trimmed, non-blank lines of the saved advisory pages.
SELECT * FROM (
    SELECT doc_id, source_label, mes, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_replace(unnest(lines), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS line
    FROM (SELECT *, split(body, chr(10)) AS lines FROM advisory_pages)
)
WHERE line != ''
