SELECT source, gender, month_end, count(*) AS posts, sum(word_count)::BIGINT AS total_words,
       avg(word_count) AS mean_words, median(word_count)::DOUBLE AS median_words, max(word_count) AS max_words
FROM all_posts
WHERE gender < 2 AND month_end IS NOT NULL AND word_count IS NOT NULL
GROUP BY ALL
