SELECT source, country, user_id, count(*) AS local_posts, total AS all_posts
FROM all_posts JOIN (SELECT source, user_id, count(*) AS total FROM all_posts GROUP BY ALL) USING (source, user_id)
WHERE country IS NOT NULL
GROUP BY ALL
