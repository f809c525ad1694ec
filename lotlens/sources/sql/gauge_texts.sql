-- Every gauge file with its decoded text and delimiter, or the reason why it has none.
WITH code_units AS (
    SELECT *,
        left(hex(file_bytes), 4) AS mark,
        if(mark = 'FFFE', regexp_replace(hex(file_bytes)[5:], '(..)(..)', '\2\1', 'g'), hex(file_bytes)[5:]) AS units
    FROM measurement_files
), checked AS (
    SELECT *,
        CASE
            WHEN NOT regexp_matches(file_path, '(^|/)F[^/]*\.csv$') THEN 'other_name'
            WHEN hex(file_bytes) IN ('', 'FFFE', 'FEFF') THEN 'empty'
            WHEN mark NOT IN ('FFFE', 'FEFF') THEN 'no_bom'
            WHEN NOT regexp_full_match(units, '([^D]...|D[0-7]..|D[89AB]..D[C-F]..)*') THEN 'bad_utf16'
        END AS problem
    FROM code_units
), decoded AS (
    SELECT *,
        regexp_replace(
            array_to_string(list_transform(
                regexp_extract_all(if(problem IS NULL, units, NULL), 'D[89AB].{6}|.{4}'),
                lambda unit: chr(if(
                    length(unit) = 4,
                    ('0x' || unit[:4])::INT,
                    65536 + (('0x' || unit[:4])::INT - 55296) * 1024 + ('0x' || unit[-4:])::INT - 56320
                ))
            ), ''),
            '\r\n?', chr(10), 'g'
        ) AS text
    FROM checked
)
SELECT file_path, modified_at, file_bytes, problem, text,
    split_part(file_path, '/', 1) AS lot_id,
    lot_id || right(left(file_path, -4), 4) AS material_id,
    CASE
        WHEN ends_with(regexp_extract(text, '^(?:"(?:[^"]|"")*"?)?[^\t\n]*(\t?)', 1), chr(9)) THEN chr(9)
        WHEN ends_with(regexp_extract(text, '^(?:"(?:[^"]|"")*"?)?[^ \n]*( ?)', 1), ' ') THEN ' '
    END AS separator
FROM decoded
