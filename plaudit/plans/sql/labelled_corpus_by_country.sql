SELECT country, review_id, normalised AS review, gender, stars
FROM reviews JOIN business_countries USING (business_id) JOIN enrich_users USING (user_id) JOIN text_words USING (text)
WHERE country IS NOT NULL AND gender < 2
QUALIFY row_number() OVER (PARTITION BY country, text ORDER BY review_id) = 1
