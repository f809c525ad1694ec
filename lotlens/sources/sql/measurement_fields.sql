-- uses: gauge_texts
-- A token is a field with the line end or delimiter before it.
WITH tokenised AS (
    SELECT file_path,
        if(
            separator = ' ',
            regexp_extract_all(chr(10) || text, '[ \n](?:"(?:[^"]|"")*"?)?[^ \n]*'),
            regexp_extract_all(chr(10) || text, '[\t\n](?:"(?:[^"]|"")*"?)?[^\t\n]*')
        ) AS tokens
    FROM gauge_texts
    WHERE separator IS NOT NULL
), tokens AS (
    SELECT file_path, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM tokenised
), numbered AS (
    SELECT *,
        count_if(token[1] = chr(10)) OVER (PARTITION BY file_path ORDER BY token_no)::INT AS row_no,
        if(
            token[2] = '"',
            replace(regexp_extract(token, '(?s)^."((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                || regexp_extract(token, '(?s)^."((?:[^"]|"")*)"?(.*)', 2),
            token[2:]
        ) AS field
    FROM tokens
)
SELECT file_path, row_no, list(field ORDER BY token_no) AS fields
FROM numbered
GROUP BY file_path, row_no
HAVING sum(length(token)) > 1
