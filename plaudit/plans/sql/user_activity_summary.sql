SELECT user_id, listed.gender, count(*) FILTER (source = 'reviews') AS review_count,
       count(*) FILTER (source = 'tips') AS tip_count, min(day) AS first_day, max(day) AS last_day,
       coalesce(sum(word_count), 0)::BIGINT AS total_words, count(DISTINCT country)::INTEGER AS countries
FROM enrich_users AS listed LEFT JOIN all_posts USING (user_id)
GROUP BY ALL
