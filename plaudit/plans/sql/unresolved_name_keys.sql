SELECT coalesce(listed.name_key, '') AS name_key, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (source = 'reviews') AS review_count, count(*) FILTER (source = 'tips') AS tip_count
FROM enrich_users AS listed LEFT JOIN all_posts USING (user_id)
WHERE listed.gender = 2
GROUP BY ALL
