-- Exact quantiles stand in for the sketches: a sketch's quantile is the bucket of the exact one.
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, lang, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeats AS (
    SELECT row_no, count(DISTINCT start + step) AS n_repeat_words
    FROM (
        SELECT row_no, start
        FROM (
            SELECT row_no, start,
                   list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
            FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
        )
        WHERE len(run) = 8
        QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
    ), range(8) steps(step)
    GROUP BY row_no
), counted AS (
    SELECT row_no, doc_id, lang, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS repeated,
           n_words < 20 OR 100 * repeated > 30 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (row_no)
), signals AS (
    SELECT *, ceil(ln(value) / ln(1.01::DOUBLE)) AS bucket
    FROM (
        SELECT row_no, lang, source, unnest([
            {place: 1, rule: 'length', value: n_words / 1, low: true, high: false},
            {place: 2, rule: 'word_length', value: word_chars / n_words, low: true, high: true},
            {place: 3, rule: 'symbols', value: (n_symbols + 1) / n_words, low: false, high: true},
            {place: 4, rule: 'duplicate_lines', value: (n_dup_lines + 1) / n_words, low: false, high: true},
            {place: 5, rule: 'repetition', value: (repeated + 1) / n_words, low: false, high: true}
        ], recursive := true)
        FROM counted WHERE NOT base_failed
    )
), fences AS (
    SELECT own.lang, source, own.rule,
           CASE WHEN len(own.buckets) >= 100 THEN own.buckets WHEN len(wide.buckets) >= 100 THEN wide.buckets END AS b,
           b[floor(0.5 * (len(b) - 1))::INT + 1] - 0.5 AS median,
           pow(1.01, 2 * (b[floor(0.05::DOUBLE * (len(b) - 1))::INT + 1] - 1) - median) AS lowest,
           pow(1.01, 2 * b[floor(0.95::DOUBLE * (len(b) - 1))::INT + 1] - median) AS highest
    FROM (SELECT lang, source, rule, list(bucket ORDER BY bucket) AS buckets FROM signals GROUP BY ALL) own
    JOIN (SELECT lang, rule, list(bucket ORDER BY bucket) AS buckets FROM signals GROUP BY ALL) wide
      ON own.lang IS NOT DISTINCT FROM wide.lang AND own.rule = wide.rule
), failures AS (
    SELECT row_no, list(s.rule ORDER BY place) AS failed_rules
    FROM signals s JOIN fences f
      ON s.lang IS NOT DISTINCT FROM f.lang AND s.source IS NOT DISTINCT FROM f.source AND s.rule = f.rule
    WHERE low AND value < lowest OR high AND value > highest
    GROUP BY row_no
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
       NOT base_failed AND failures.failed_rules IS NULL AS kept, coalesce(failures.failed_rules, []) AS failed_rules
FROM counted LEFT JOIN failures USING (row_no)
