SELECT state, gender,
       count(*) FILTER (source = 'reviews') AS review_count, count(*) FILTER (source = 'tips') AS tip_count,
       count(DISTINCT user_id) AS authors, avg(word_count) FILTER (source = 'reviews') AS mean_review_words,
       avg(word_count) FILTER (source = 'tips') AS mean_tip_words
FROM all_posts
WHERE gender < 2 AND state IS NOT NULL
GROUP BY ALL
