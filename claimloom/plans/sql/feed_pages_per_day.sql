-- Rows and pages of 100 for every day between the first stamp and the last.
-- uses: stamped_claims
WITH days AS (
    SELECT unnest(generate_series(min(stamp)::DATE, max(stamp)::DATE, INTERVAL 1 DAY))::DATE AS change_date
    FROM stamped_claims
)
SELECT change_date, count(stamp) AS record_count, greatest(ceil(count(stamp) / 100), 1)::BIGINT AS page_count
FROM days LEFT JOIN stamped_claims ON stamp::DATE = change_date
GROUP BY ALL
