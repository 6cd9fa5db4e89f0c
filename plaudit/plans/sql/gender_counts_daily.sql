SELECT source, day, count(*) FILTER (gender = 1) AS male_count, count(*) FILTER (gender = 0) AS female_count
FROM all_posts
WHERE day IS NOT NULL
GROUP BY ALL
HAVING male_count > 0 AND female_count > 0
