-- uses: rule_measures
WITH checked AS (
    SELECT *,
           concat_ws(
               ',',
               if(n_words < 20, 'too_short', NULL),
               if(100 * n_repeat_words > 30 * n_words, 'repetitive', NULL),
               if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL),
               if(10 * n_symbols > n_words, 'symbols', NULL),
               if(10 * n_dup_lines > 3 * n_lines, 'duplicate_lines', NULL),
               if(2 * n_capital_runs > n_words, 'capitals', NULL)
           ) AS failed_rules
    FROM rule_measures
), hosts AS (
    SELECT source, count(*) AS n_docs, count(*) FILTER (failed_rules <> '') AS n_failed
    FROM checked
    GROUP BY source
), moments AS (
    SELECT *,
           avg(n_failed / n_docs) OVER () AS mean,
           avg(1 / n_docs) OVER () AS noise,
           var_samp(n_failed / n_docs) OVER () - mean * (1 - mean) * noise AS excess
    FROM hosts
), shrunk AS (
    SELECT source,
           if(excess > 0, least(greatest(mean * (1 - mean) * (1 - noise) / excess - 1, 2), 1000), 1000) AS strength,
           (n_failed + mean * strength) / (n_docs + strength) AS host_failure_rate
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       failed_rules = '' AND host_failure_rate <= 0.5 AS kept,
       failed_rules,
       host_failure_rate,
       host_failure_rate > 0.5 AS host_blocked
FROM checked JOIN shrunk ON checked.source IS NOT DISTINCT FROM shrunk.source
