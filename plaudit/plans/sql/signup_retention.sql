SELECT member_month, gender, months_since, group_size, count(DISTINCT user_id) AS active_users, count(*) AS posts,
       active_users / group_size AS active_share
FROM (SELECT *, date_diff('month', member_month, month_end)::INTEGER AS months_since FROM all_posts)
JOIN (SELECT member_month, gender, count(*) AS group_size FROM enrich_users GROUP BY ALL) USING (member_month, gender)
WHERE gender < 2 AND months_since >= 0
GROUP BY member_month, gender, months_since, group_size
