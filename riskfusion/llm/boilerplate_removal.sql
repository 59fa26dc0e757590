-- uses: numbered_documents
WITH pages AS (
    SELECT row_no, source, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS n_host_pages
    FROM numbered_documents
), lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM pages
), trimmed AS (
    SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS bare
    FROM lines
), judged AS (
    SELECT *,
           count(DISTINCT row_no) OVER (PARTITION BY source, bare) AS n_pages,
           bare <> '' AND n_pages >= 3 AND n_pages / n_host_pages > 0.01 AS dropped
    FROM trimmed
), rewritten AS (
    SELECT row_no,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines,
           count(*) FILTER (dropped) AS n_dropped
    FROM judged
    GROUP BY row_no
)
SELECT doc_id, source, rewritten.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM numbered_documents LEFT JOIN rewritten USING (row_no)
