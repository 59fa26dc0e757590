-- uses: numbered_documents
WITH uses AS (
    SELECT row_no,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           )) AS word
    FROM (SELECT row_no, text FROM numbered_documents UNION ALL BY NAME SELECT text FROM benchmark)
), hashed AS (
    -- CRC-32, one bit at a time from the lowest of each byte; 3988292384 is its reflected polynomial.
    SELECT word,
           xor(4294967295, list_reduce(
               [(bits[i // 8 * 8 + 8 - i % 8])::BIGINT FOR i IN range(length(bits))],
               lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384),
               4294967295
           )) % 10000 AS bucket
    FROM (SELECT DISTINCT word, bin(word) AS bits FROM uses)
), histograms AS (
    SELECT bucket, count(row_no) AS s, count(*) - count(row_no) AS t
    FROM uses JOIN hashed USING (word)
    GROUP BY bucket
), gains AS (
    SELECT bucket,
           floor(1000 * ln(
               (t + 1)::DOUBLE * (sum(s) OVER () + 10000) / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))
           ))::BIGINT AS gain
    FROM histograms
), weighted AS (
    SELECT any_value(doc_id) AS doc_id, count(word) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight
    FROM numbered_documents LEFT JOIN uses USING (row_no) LEFT JOIN hashed USING (word) LEFT JOIN gains USING (bucket)
    GROUP BY row_no
), scored AS (
    SELECT * EXCLUDE (h), weight + floor(-1000 * ln(-ln((h::DOUBLE + 0.5) / 4294967296)))::BIGINT AS score
    FROM (SELECT *, ('0x' || sha256(concat_ws(':', '2024', doc_id))[:8])::BIGINT AS h FROM weighted)
)
SELECT *,
       CASE WHEN n_features >= 20 AND row_number() OVER queue <= 10 * count(*) OVER eligible // 100
            THEN row_number() OVER queue END AS rank,
       n_features AS n_words
FROM scored
WINDOW eligible AS (PARTITION BY n_features >= 20),
       queue AS (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id NULLS LAST)
