WITH counted(source, date, was_there, is_there) AS (
    SELECT 'reviews', date, 1, 0 FROM (SELECT DISTINCT * FROM reviews)
    UNION ALL SELECT 'reviews', date, 0, 1 FROM upsert_reviews
    UNION ALL SELECT 'tips', date, 1, 1 FROM tips
    UNION ALL SELECT 'tips', date, 0, 1 FROM delivered WHERE kind = 'tip'
)
SELECT source, month_end, sum(was_there)::BIGINT AS posts_before, sum(is_there)::BIGINT AS posts_after
FROM counted JOIN calendar USING (date)
WHERE month_end IS NOT NULL
GROUP BY ALL
