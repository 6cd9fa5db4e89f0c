SELECT source, country, month_end, count(*) AS posts, posts / sum(posts) OVER (PARTITION BY source, country) AS share
FROM cohort_posts
GROUP BY source, country, month_end
