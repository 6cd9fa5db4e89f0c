SELECT month_end, count(*) AS review_count, coalesce(sum(word_count), 0)::BIGINT AS total_words
FROM (SELECT DISTINCT * FROM enrich_reviews)
WHERE month_end IS NOT NULL
GROUP BY month_end
