WITH sources(table_name, total_rows, distinct_rows) AS (
    SELECT 'reviews', count(*), count(DISTINCT reviews) FROM reviews
    UNION ALL SELECT 'tips', count(*), count(DISTINCT tips) FROM tips
)
SELECT table_name,
       unnest(['repeated_row', 'bad_date', 'null_text', 'unknown_user', 'unknown_business']) AS check_name,
       total_rows - unnest([distinct_rows, count(day), count(word_count), count(gender), count(listed.business_id)])
           AS failing_rows,
       total_rows
FROM sources LEFT JOIN all_posts ON source = table_name LEFT JOIN businesses AS listed USING (business_id)
GROUP BY table_name, total_rows, distinct_rows
UNION ALL SELECT 'reviews', 'bad_stars', count(*) - count(*) FILTER (stars BETWEEN 1 AND 5), count(*) FROM reviews
UNION ALL SELECT 'users', 'bad_date', count(*) - count(member_month), count(*) FROM enrich_users
UNION ALL SELECT 'users', 'null_name', count(*) - count(name), count(*) FROM users
UNION ALL SELECT 'businesses', 'no_country', count(*) - count(country), count(*) FROM business_countries
