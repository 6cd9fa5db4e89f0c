SELECT DISTINCT review_id, user_id, business_id, stars, row_count, review_count
FROM reviews
JOIN (
    SELECT min(review_id) AS review_id, count(*) AS row_count, count(DISTINCT review_id) AS review_count
    FROM reviews
    WHERE text IS NOT NULL
    GROUP BY text
) USING (review_id)
