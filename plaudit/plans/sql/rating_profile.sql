SELECT country, gender, stars, count(*) AS review_count,
       review_count / sum(review_count) OVER (PARTITION BY country, gender) AS share, avg(word_count) AS mean_words
FROM all_posts
WHERE stars BETWEEN 1 AND 5 AND country IS NOT NULL AND gender IS NOT NULL
GROUP BY country, gender, stars
