-- The fields of each non-empty line of each enrollment file; line 1 is the header.
WITH files AS (
    SELECT file_id, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM beneficiary_files
),
lines AS (SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files)
SELECT file_id, line_no,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"')
            ELSE field END
    ) AS fields
FROM lines
