-- Every dated post once for each cohort of its author.
SELECT source, members.country, user_id, gender, month_end, coalesce(all_posts.country, 'none') AS post_country
FROM country_cohorts AS members JOIN all_posts USING (source, user_id)
WHERE month_end IS NOT NULL
