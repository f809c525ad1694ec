WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, count(DISTINCT place + shift) AS n
    FROM (SELECT * FROM windows QUALIFY count(phrase) OVER (PARTITION BY row_no, phrase) > 1), range(3) shifts(shift)
    GROUP BY row_no
), checked AS (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        concat_ws(',',
            CASE WHEN n_words < 50 THEN 'too_short' END,
            CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeated_phrases' END,
            CASE WHEN 100 * n_dup_lines > 50 * len(lines) THEN 'repeated_lines' END,
            CASE WHEN 100 * n_symbols > 30 * n_words THEN 'symbols' END,
            CASE WHEN word_chars < 2 * n_words OR word_chars > 20 * n_words THEN 'word_length' END) AS failed_rules
    FROM split LEFT JOIN repeated USING (row_no)
), hosts AS (
    SELECT source, count(*) AS n_docs, count(*) FILTER (failed_rules != '') AS n_failed
    FROM checked WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT avg(n_failed / n_docs) AS mean, avg(1 / n_docs) AS noise,
        (var_samp(n_failed / n_docs) / nullif(mean * (1 - mean), 0) - noise) / nullif(1 - noise, 0) AS correlation,
        CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS strength
    FROM hosts
), verdicts AS (
    SELECT source, (n_failed + mean * strength) / (n_docs + strength) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    failed_rules = '' AND NOT coalesce(host_failure_rate > 0.5, false) AS kept,
    failed_rules, host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM checked LEFT JOIN verdicts USING (source)
