-- The numbered and stamped records of the sound export files, each with a map of its file's fields.
WITH tokens AS (
    SELECT file_id, delivered_at, unnest(found) AS token, generate_subscripts(found, 1) AS place,
        array_to_string(found, '') = text AS is_well_quoted
    FROM (
        SELECT *, regexp_extract_all(text, '("([^"]|"")*"|[^",\n]*?)(,|\r?\n)') AS found
        FROM (SELECT *, regexp_replace(body, '^\x{FEFF}', '') || chr(10) AS text FROM claim_export_files)
    )
),
cells AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS cell,
        count(*) FILTER (ends_with(token, chr(10)))
            OVER (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens
),
records AS (
    SELECT file_id, delivered_at, line_no, is_well_quoted,
        list(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END ORDER BY place) AS cells
    FROM cells
    GROUP BY ALL
    HAVING count(*) > 1 OR max(cell) <> ''
),
headers AS (
    SELECT file_id, min(line_no) AS header_no, [upper(name) FOR name IN arg_min(cells, line_no)] AS header
    FROM records
    GROUP BY file_id
    HAVING bool_and(is_well_quoted) AND list_unique(header) = len(header)
        AND list_has_all(header, ['CLM_ID', 'DESYNPUF_ID']) AND max(len(cells)) = len(header)
)
SELECT file_id, row_number() OVER (ORDER BY delivered_at, file_id, line_no) AS feed_seq,
    replace((TIMESTAMP '2026-01-01' + to_minutes(feed_seq - 1))::VARCHAR, ' ', 'T') AS updated_at,
    map(header, list_resize(cells, len(header), '')) AS fields,
    coalesce(array_to_string([
        entry.key || '=' || entry.value FOR entry IN list_sort(map_entries(fields))
        IF entry.value <> '' AND NOT regexp_full_match(entry.key,
            'DESYNPUF_ID|CLM_(ID|FROM_DT|THRU_DT|PMT_AMT|UTLZN_DAY_CNT|DRG_CD|RMRK_TXT)|PRVDR_NUM'
            || '|NCH_PRMRY_PYR_CLM_PD_AMT|ICD9_(DGNS|PRCDR)_CD_([1-9]|10)')
    ], '|'), '') AS further_fields
FROM records JOIN headers USING (file_id)
WHERE line_no > header_no
