-- Compares all documents that share a shingle, and follows the links to their end.
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), runs AS (
    SELECT DISTINCT row_no, concat_ws(' ',
        word, lead(word) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along, lead(word, 4) OVER along
    ) AS shingle
    FROM (SELECT row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)
), postings AS MATERIALIZED (
    SELECT row_no, count(*) OVER (PARTITION BY row_no) AS size, shingle FROM runs
), links AS MATERIALIZED (
    SELECT a.row_no AS one, b.row_no AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM worded
    UNION
    SELECT other, doc_id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM worded
JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
LEFT JOIN (SELECT DISTINCT row_no, size FROM postings) USING (row_no)
