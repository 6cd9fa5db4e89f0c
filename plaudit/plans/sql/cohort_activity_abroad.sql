SELECT source, country AS cohort_country, post_country, count(*) AS posts, count(DISTINCT user_id) AS authors,
       posts / sum(posts) OVER (PARTITION BY source, country) AS share
FROM cohort_posts
GROUP BY source, country, post_country
