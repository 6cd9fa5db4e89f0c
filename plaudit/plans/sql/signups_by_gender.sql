SELECT member_month AS month_end,
       count(*) FILTER (gender = 1) AS male_count, count(*) FILTER (gender = 0) AS female_count
FROM enrich_users
WHERE member_month IS NOT NULL
GROUP BY ALL
HAVING male_count > 0 AND female_count > 0
