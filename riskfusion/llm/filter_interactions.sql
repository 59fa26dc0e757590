WITH worded AS (
    SELECT doc_id,
           coalesce(source, '') AS part,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(
               if(len(words) < 50, 'A', ''),
               if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(rank() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) > 1, 'E', '')
           ) AS failed,
           EXISTS (FROM labels WHERE labels.doc_id = worded.doc_id AND quality = 1) AS is_good,
           EXISTS (FROM labels WHERE labels.doc_id = worded.doc_id AND toxic = 1) AS is_toxic
    FROM worded
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, generate_series(1, 5) numbers(step)
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), fates AS (
    SELECT *,
           filter_order[step] AS letter,
           coalesce(list_min([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])]), 6) AS leaves_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
), totals AS (
    SELECT part,
           filter_order,
           step,
           letter,
           sum(if(leaves_at > step, n, 0))::BIGINT AS kept,
           sum(if(leaves_at = step, n, 0))::BIGINT AS removed,
           sum(if(leaves_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(leaves_at = step AND is_good, n, 0))::BIGINT AS good_lost,
           sum(if(leaves_at = step AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM totals
