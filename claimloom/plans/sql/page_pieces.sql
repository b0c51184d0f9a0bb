-- Each array or non-blank line of a page, with its records if it is sound and null if not.
WITH pieces AS (
    SELECT page_id, pull_id, true AS is_array, 1 AS line_no, body AS text
    FROM bronze_pages WHERE regexp_matches(body, '^\s*\[')
    UNION ALL
    SELECT page_id, pull_id, false, generate_subscripts(string_split(body, chr(10)), 1),
        unnest(string_split(body, chr(10)))
    FROM bronze_pages WHERE NOT regexp_matches(body, '^\s*\[')
),
parsed AS (
    SELECT *, CASE WHEN NOT json_valid(text) THEN NULL WHEN is_array THEN json_extract(text, '$[*]')
        ELSE [text::JSON] END AS items
    FROM pieces WHERE regexp_matches(text, '\S')
)
SELECT page_id, pull_id, is_array, line_no::INTEGER AS line_no,
    CASE WHEN len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
        THEN items END AS records
FROM parsed
