-- Reviews and tips with all that is known of their author and business; null where those are not listed.
SELECT *
FROM (
    SELECT 'reviews' AS source, user_id, business_id, stars, day, month_end, word_count FROM enrich_reviews
    UNION ALL
    SELECT 'tips', user_id, business_id, NULL, day, month_end, word_count FROM enrich_tips
)
LEFT JOIN enrich_users USING (user_id)
LEFT JOIN business_countries USING (business_id)
