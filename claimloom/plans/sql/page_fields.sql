-- Each top-level field of each record; of a repeated name, the last.
-- uses: page_records
SELECT page_id, line_no, record_no, field.key AS name, field.type, field.value ->> '$' AS text
FROM page_records, json_each(record) field
QUALIFY row_number() OVER (PARTITION BY page_id, line_no, record_no, field.key ORDER BY field.id DESC) = 1
