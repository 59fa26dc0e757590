-- uses: numbered_documents
WITH cut AS (
    SELECT *,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT * REPLACE (coalesce(text, '') AS text) FROM numbered_documents)
), windows AS (
    SELECT row_no, place, list(word) OVER next_eight AS wording
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut)
    WINDOW next_eight AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT row_no, unnest(range(place, place + 8)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, wording) > 1)
    )
    GROUP BY row_no
)
SELECT doc_id,
       source,
       len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(lines) AS n_lines,
       len(regexp_extract_all(text, '\p{Lu}{2,}')) AS n_capital_runs
FROM cut LEFT JOIN repeats USING (row_no)
