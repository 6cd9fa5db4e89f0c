SELECT source, country, gender, month_end, count(*) AS posts,
       posts / sum(posts) OVER (PARTITION BY source, country, gender) AS share
FROM cohort_posts
WHERE gender < 2
GROUP BY source, country, gender, month_end
