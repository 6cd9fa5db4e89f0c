WITH cohorts AS (SELECT source, country, list(user_id) AS members FROM country_cohorts GROUP BY ALL)
SELECT a.source, a.country AS country_a, b.country AS country_b, len(a.members) AS users_a, len(b.members) AS users_b,
       len(list_intersect(a.members, b.members)) AS shared_users,
       shared_users / (users_a + users_b - shared_users) AS jaccard
FROM cohorts AS a JOIN cohorts AS b ON a.source = b.source AND a.country < b.country
