-- Records and pages per field name and JSON type.
-- uses: page_records page_fields
SELECT name AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS record_count, count(DISTINCT page_id) AS page_count,
    count(*) / (SELECT count(*) FROM page_records) AS record_share
FROM page_fields
GROUP BY 1, 2
