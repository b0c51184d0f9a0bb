-- The records stamped at or before the greatest stamp ahead of them in the feed.
-- uses: stamped_claims
WITH marked AS (
    SELECT *, max(stamp) OVER (ORDER BY feed_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT DISTINCT feed_seq, updated_at, stamp FROM stamped_claims WHERE stamp IS NOT NULL)
)
SELECT feed_seq, updated_at, replace(mark::VARCHAR, ' ', 'T') AS mark_on_arrival,
    date_diff('second', stamp, mark) AS seconds_late
FROM marked
WHERE stamp <= mark
