-- uses: numbered_documents
WITH worded AS (
    SELECT row_no,
           item_id::VARCHAR AS item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT row_no, text FROM numbered_documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, unnest([words[i : i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS wording
    FROM worded
    WHERE row_no IS NULL AND len(words) > 0
), document_windows AS (
    SELECT row_no, place, list(word) OVER next_ten AS wording
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE row_no > 0)
    WINDOW next_ten AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + len(item_windows.wording))) AS hit
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(wording)) FROM item_windows)) AS width FROM document_windows) own
    JOIN item_windows ON own.wording[1 : width] = item_windows.wording
), totals AS (
    SELECT row_no,
           count(DISTINCT hit) AS n_hit,
           count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM numbered_documents JOIN worded USING (row_no) LEFT JOIN totals USING (row_no)
